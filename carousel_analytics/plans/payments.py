"""Payment reports: refunds, daily revenue and exact amount percentiles per offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.sources.tables import read_sources


# A range of amounts has this many bits' worth of parts.
RANGE_BITS = 20


def _money_sum(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("total"))), F.lit(0)).cast(schemas.MONEY_SUM)


def refund_rate_by_offer(pays: DataFrame) -> DataFrame:
    """Per offer: pays, refunds (negative totals), refunded amount and refund share."""
    refund = F.col("total") < 0
    return (
        pays.groupBy("value_prop")
        .agg(
            F.count(F.lit(1)).alias("n_pays"),
            F.count(F.when(refund, F.lit(1))).alias("n_refunds"),
            _money_sum(refund).alias("refund_total"),
        )
        .withColumn("refund_share", F.col("n_refunds") / F.col("n_pays"))
    )


def revenue_by_offer_day(pays: DataFrame) -> DataFrame:
    """Per pay day and offer: pays, gross, refunded and net amounts (exact decimals)."""
    return (
        pays.where(F.col("pay_date").isNotNull())
        .groupBy("pay_date", "value_prop")
        .agg(
            F.count(F.lit(1)).alias("n_pays"),
            _money_sum(F.col("total") > 0).alias("gross"),
            _money_sum(F.col("total") < 0).alias("refunds"),
            _money_sum(F.col("total").isNotNull()).alias("net"),
        )
    )


def pay_amount_quantiles(
    pays: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Exact nearest-rank percentiles of pay amounts per offer.

    ``p_q`` is the smallest amount ``t`` with at least ``q`` of the offer's non-NULL
    amounts ``<= t``, i.e. the value at rank ``ceil(q * N)``.  Amounts are counted per distinct
    ``(offer, amount)``, and these counts are summed over ranges of amounts and ranges of ranges.
    From the widest ranges down, only the one that holds the rank is looked into, so no
    task sorts all amounts of an offer: it sees ``2 ** RANGE_BITS`` ranges or amounts at most.
    """
    levels = [
        pays.where(F.col("total").isNotNull())
        .groupBy("value_prop", (F.col("total") * 100).cast("long").alias("part"))
        .agg(F.count(F.lit(1)).alias("c"))
    ]
    for _ in range(2):  # three levels hold every amount of 18 digits
        parts = levels[-1].groupBy("value_prop", F.shiftright("part", RANGE_BITS).alias("part"))
        levels.append(parts.agg(F.sum("c").alias("c")))

    # Integer arithmetic for the target rank avoids float error at exact multiples.
    wanted = F.explode(F.array(*[F.lit(round(q * 10000)) for q in quantiles])).alias("q")
    found = levels[-1].groupBy("value_prop").agg(F.sum("c").alias("n_amounts")).select("*", wanted)
    found = found.withColumn("rank", F.expr("(n_amounts * q + 9999) div 10000"))
    running = Window.partitionBy("value_prop", "q").orderBy("part")
    for level in reversed(levels):
        inside = level.select(F.col("value_prop").alias("offer"), "part", "c")
        match = F.col("value_prop").eqNullSafe(F.col("offer"))
        if level is not levels[-1]:
            match &= F.shiftright("part", RANGE_BITS) == F.col("range")
        ranked = found.join(inside, match).withColumn("before", F.sum("c").over(running) - F.col("c"))
        found = ranked.where("before < rank AND rank <= before + c").select(
            "value_prop", "n_amounts", "q", (F.col("rank") - F.col("before")).alias("rank"), F.col("part").alias("range")
        )
    amount = (F.col("range").cast("decimal(20,0)") / 100).cast(schemas.PAYS["total"].dataType)
    return found.groupBy("value_prop").agg(
        F.first("n_amounts").alias("n_amounts"),
        *[F.max(F.when(F.col("q") == round(q * 10000), amount)).alias(f"p{round(q * 100)}") for q in quantiles],
    )


def run_refund_rate_by_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: pays, refunds, refunded amount and refund share."""
    return refund_rate_by_offer(*read_sources(spark, tables_dir, "pays"))


def run_revenue_by_offer_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pay day and offer: gross, refunded and net amounts."""
    return revenue_by_offer_day(*read_sources(spark, tables_dir, "pays"))


def run_pay_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of pay amounts per offer."""
    return pay_amount_quantiles(*read_sources(spark, tables_dir, "pays"))


# DuckDB statements over the view pays.
REFUND_RATE_BY_OFFER_SQL = """
SELECT value_prop, count(*) AS n_pays, count(*) FILTER (WHERE total < 0) AS n_refunds,
       CAST(coalesce(sum(total) FILTER (WHERE total < 0), 0) AS DECIMAL(28, 2)) AS refund_total,
       count(*) FILTER (WHERE total < 0) / count(*) AS refund_share
FROM pays GROUP BY value_prop
"""

REVENUE_BY_OFFER_DAY_SQL = """
SELECT pay_date, value_prop, count(*) AS n_pays,
       CAST(coalesce(sum(total) FILTER (WHERE total > 0), 0) AS DECIMAL(28, 2)) AS gross,
       CAST(coalesce(sum(total) FILTER (WHERE total < 0), 0) AS DECIMAL(28, 2)) AS refunds,
       CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS net
FROM pays WHERE pay_date IS NOT NULL GROUP BY pay_date, value_prop
"""

PAY_AMOUNT_QUANTILES_SQL = """
WITH r AS (
  SELECT value_prop, total,
         row_number() OVER (PARTITION BY value_prop ORDER BY total) AS rn,
         count(*) OVER (PARTITION BY value_prop) AS n
  FROM pays WHERE total IS NOT NULL)
SELECT value_prop, CAST(max(n) AS BIGINT) AS n_amounts,
       CAST(max(total) FILTER (WHERE rn = ceil(n * 0.5)) AS DECIMAL(18, 2)) AS p50,
       CAST(max(total) FILTER (WHERE rn = ceil(n * 0.9)) AS DECIMAL(18, 2)) AS p90,
       CAST(max(total) FILTER (WHERE rn = ceil(n * 0.99)) AS DECIMAL(18, 2)) AS p99
FROM r GROUP BY value_prop
"""
