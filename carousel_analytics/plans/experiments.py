"""Reports that decide what the carousel shows: A/B tests, and new orders judged on old prints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.functions.dates import in_range
from carousel_analytics.operators.history import OFFER_KEYS, keys_present
from carousel_analytics.operators.joins import LABEL_KEYS
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import parse_date

METRICS = ("taps", "pays", "amount")


def user_outcomes(
    prints: DataFrame, taps: DataFrame, pays: DataFrame, start: dt.date, test_days: int = 14, earlier_days: int = 28
) -> DataFrame:
    """One row per user shown the carousel in ``[start, start + test_days)``: taps, pays and paid amount in
    that period (``y_*``) and in the ``earlier_days`` before it (``x_*``), 0 if none."""
    end, before = start + dt.timedelta(days=test_days), start - dt.timedelta(days=earlier_days)
    zero, one = F.lit(0), F.lit(1)
    amount = F.coalesce(F.col("total"), zero).cast("decimal(18,2)").alias("amount")
    none = zero.cast("decimal(18,2)").alias("amount")
    shown = prints.where(in_range("day", start, end)).select(
        "user_id", "day", one.alias("prints"), zero.alias("taps"), zero.alias("pays"), none
    )
    tapped = taps.select("user_id", "day", zero.alias("prints"), one.alias("taps"), zero.alias("pays"), none)
    paid = pays.select(
        "user_id", F.col("pay_date").alias("day"), zero.alias("prints"), zero.alias("taps"), one.alias("pays"), amount
    )
    rows = shown.union(tapped).union(paid).where(F.col("user_id").isNotNull() & in_range("day", before, end))
    in_test = F.col("day") >= F.lit(start)
    sums = [
        F.sum(F.when(period, F.col(m)).otherwise(0)).cast("double").alias(f"{name}_{m}")
        for m in METRICS
        for name, period in (("y", in_test), ("x", ~in_test))
    ]
    return rows.groupBy("user_id").agg(F.sum("prints").alias("prints"), *sums).where("prints > 0").drop("prints")


def _metric_readout(metric: str) -> Column:
    """The readout of one metric as a struct of aggregates over users with a ``treated`` flag."""
    x, y, treated = F.col(f"x_{metric}"), F.col(f"y_{metric}"), F.col("treated")
    slope = F.when(F.min(x) < F.max(x), F.covar_samp(x, y) / F.var_samp(x)).otherwise(0.0)

    def group(flag: Column) -> tuple[Column, Column, Column, Column]:
        """Users, mean outcome, mean adjusted outcome (up to a constant) and its squared standard error."""
        gx, gy = F.when(flag, x), F.when(flag, y)
        n = F.count(gy)
        variance = F.var_samp(gy) - 2 * slope * F.covar_samp(gx, gy) + slope * slope * F.var_samp(gx)
        return n, F.avg(gy), F.avg(gy) - slope * F.avg(gx), F.when(n > 1, F.greatest(variance, F.lit(0.0)) / n)

    n0, mean0, adjusted0, error0 = group(~treated)
    n1, mean1, adjusted1, error1 = group(treated)
    return F.struct(
        F.lit(metric).alias("metric"),
        n0.alias("n_control"),
        n1.alias("n_treated"),
        mean0.alias("mean_control"),
        mean1.alias("mean_treated"),
        (adjusted1 - adjusted0).alias("lift"),
        F.sqrt(error1 + error0).alias("std_err"),
    )


def experiment_readout(outcomes: DataFrame, treated: Column) -> DataFrame:
    """How much treated users differ from control users in each metric, and the standard error.

    Each user's outcome is first corrected by what they did before the test, as far as that predicts the
    outcome over both groups.  This leaves the expected difference as it is and narrows its error.  One
    aggregation without any grouping key gives all metrics, so every task reduces its users to one row.
    Figures without enough users are NULL.
    """
    users = outcomes.withColumn("treated", treated)
    return users.agg(F.array(*[_metric_readout(m) for m in METRICS]).alias("found")).select(F.inline("found"))


def run_experiment_readout(spark: SparkSession, tables_dir: str, start: str = "2025-04-01") -> DataFrame:
    """Readout of a test that began on ``start`` and treated the users with odd ids."""
    outcomes = user_outcomes(*read_sources(spark, tables_dir, "prints", "taps", "pays"), parse_date(start))
    return experiment_readout(outcomes, F.col("user_id") % 2 != 0)


def order_tap_rate(
    prints: DataFrame, taps: DataFrame, order: DataFrame, start: dt.date, days: int = 7, slots: int = 6
) -> DataFrame:
    """The tap rate that a new carousel order would have had, per slot and over all (NULL position).

    ``order`` gives each user's offers their new ``slot``: ``user_id, value_prop, slot``, each pair once.
    Only prints that happen to stand where the new order puts them say something about it.  Each of them
    is weighted by how rarely its offer stood in that slot, so that offers seldom shown there count as
    much as others.  Prints of users without an order are left out.

    Prints are reduced to user, offer and slot before they meet the order, and to offer and slot before
    the shares are taken, so a hot user or offer is a few rows by then.
    """
    end = start + dt.timedelta(days=days)
    logged = flatten_event_data(prints).where(
        in_range("day", start, end) & F.col("position").between(0, slots - 1) & keys_present(OFFER_KEYS)
    )
    tapped = flatten_event_data(taps).where(in_range("day", start, end) & keys_present(LABEL_KEYS))
    counts = (
        logged.groupBy(*LABEL_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .join(tapped.select(*LABEL_KEYS, F.lit(True).alias("hit")).distinct(), LABEL_KEYS, "left")
        .groupBy(*OFFER_KEYS, "position")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("hits"))
    )
    on_new_slot = F.col("position") == F.col("slot")
    cells = (
        counts.join(order.select("user_id").distinct(), "user_id", "left_semi")
        .join(order.select(*OFFER_KEYS, "slot"), OFFER_KEYS, "left")
        .groupBy("value_prop", "position")
        .agg(
            F.sum("n").alias("n"),
            F.sum("hits").alias("hits"),
            F.sum(F.when(on_new_slot, F.col("n")).otherwise(0)).alias("matched"),
            F.sum(F.when(on_new_slot, F.col("hits")).otherwise(0)).alias("matched_hits"),
        )
    )
    weight = F.sum("n").over(Window.partitionBy("value_prop")) / F.col("n")
    total = F.sum(F.col("weight") * F.col("matched"))
    return (
        cells.withColumn("weight", weight)
        .rollup("position")
        .agg(
            F.sum("n").alias("n_prints"),
            F.sum("matched").alias("n_matched"),
            (F.sum("hits") / F.sum("n")).alias("old_rate"),
            F.when(total > 0, F.sum(F.col("weight") * F.col("matched_hits")) / total).alias("new_rate"),
        )
    )


# DuckDB statement over the views prints, taps and pays: the test of 2025-04-01, odd users treated.
EXPERIMENT_READOUT_SQL = """
WITH u AS (
  SELECT DISTINCT user_id FROM prints
  WHERE user_id IS NOT NULL AND day >= DATE '2025-04-01' AND day < DATE '2025-04-15'),
e AS (
  SELECT 'taps' AS metric, user_id, day, 1.0::DOUBLE AS v FROM taps
  UNION ALL SELECT 'pays', user_id, pay_date, 1.0 FROM pays
  UNION ALL SELECT 'amount', user_id, pay_date, coalesce(total, 0)::DOUBLE FROM pays),
xy AS (
  SELECT m.metric, u.user_id, u.user_id % 2 <> 0 AS treated,
         coalesce(sum(v) FILTER (WHERE day >= DATE '2025-04-01' AND day < DATE '2025-04-15'), 0) AS y,
         coalesce(sum(v) FILTER (WHERE day >= DATE '2025-03-04' AND day < DATE '2025-04-01'), 0) AS x
  FROM u CROSS JOIN (VALUES ('taps'), ('pays'), ('amount')) m(metric)
  LEFT JOIN e ON e.user_id = u.user_id AND e.metric = m.metric
  GROUP BY ALL),
b AS (
  SELECT metric, avg(x) AS m, CASE WHEN min(x) < max(x) THEN covar_samp(x, y) / var_samp(x) ELSE 0 END AS b
  FROM xy GROUP BY metric),
z AS (SELECT xy.*, y - b * (x - m) AS z FROM xy JOIN b USING (metric))
SELECT metric, count(*) FILTER (WHERE NOT treated) AS n_control, count(*) FILTER (WHERE treated) AS n_treated,
       avg(y) FILTER (WHERE NOT treated) AS mean_control, avg(y) FILTER (WHERE treated) AS mean_treated,
       avg(z) FILTER (WHERE treated) - avg(z) FILTER (WHERE NOT treated) AS lift,
       sqrt(var_samp(z) FILTER (WHERE treated) / count(*) FILTER (WHERE treated)
            + var_samp(z) FILTER (WHERE NOT treated) / count(*) FILTER (WHERE NOT treated)) AS std_err
FROM z GROUP BY metric
"""
