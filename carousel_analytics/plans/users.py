"""User-level reports: time to first tap, favourite offers, the heaviest users per source
and user-days that look automated."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators.history import keys_present
from carousel_analytics.sources.tables import read_sources


def days_to_first_tap(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Per user and offer shown: first print day, first tap on or after it, days between.

    Taps are reduced to distinct ``(user, offer, day)`` before the join, so a user who taps
    all day long contributes one row per day.
    """
    keys = ["user_id", "value_prop", "day"]
    first = (
        flatten_event_data(prints)
        .where(keys_present(keys))
        .groupBy("user_id", "value_prop")
        .agg(F.min("day").alias("first_print_day"))
    )
    tap_days = flatten_event_data(taps).where(keys_present(keys)).select(*keys).distinct()
    first_tap = (
        first.join(tap_days, ["user_id", "value_prop"])
        .where(F.col("day") >= F.col("first_print_day"))
        .groupBy("user_id", "value_prop")
        .agg(F.min("day").alias("first_tap_day"))
    )
    return first.join(first_tap, ["user_id", "value_prop"], "left").select(
        "user_id",
        "value_prop",
        "first_print_day",
        "first_tap_day",
        F.datediff("first_tap_day", "first_print_day").cast("long").alias("days_to_tap"),
    )


def user_top_offers(taps: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most-tapped offers; ties go to the smaller name (code point order).

    Taps are counted per (user, offer) first, so the ranking window sees one row per offer a
    user tapped, never the user's raw taps.
    """
    counts = (
        flatten_event_data(taps)
        .where(keys_present(["user_id", "value_prop"]))
        .groupBy("user_id", "value_prop")
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )
    order = Window.partitionBy("user_id").orderBy(F.col("n_taps").desc(), F.col("value_prop").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "value_prop", "n_taps")
    )


def hot_user_profile(sources: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Per source, the ``k`` users with most rows and their share of all its rows.

    Per-user counts are aggregated in parallel; the top ``k`` of each source is then a
    distributed take-ordered (a per-partition top ``k`` merged), never a global sort.
    """
    out = None
    for name, df in sources.items():
        total = df.agg(F.count(F.lit(1))).scalar()
        per_user = (
            df.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        top = per_user.orderBy(F.col("n_rows").desc(), F.col("user_id").asc()).limit(k)
        ranked = (
            top.withColumn(
                "rank",
                F.row_number().over(
                    Window.partitionBy(F.lit(name)).orderBy(F.col("n_rows").desc(), F.col("user_id").asc())
                ),
            )
            .select(
                F.lit(name).alias("source"),
                "rank",
                "user_id",
                "n_rows",
                (F.col("n_rows") / total).alias("share"),
            )
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def suspect_bot_users(prints: DataFrame, threshold: float = 0.05) -> DataFrame:
    """User-days whose prints exceed ``threshold`` of that day's prints."""
    rows = prints.where(keys_present(["user_id", "day"]))
    per_user = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_prints"))
    per_day = per_user.groupBy("day").agg(F.sum("n_prints").cast("long").alias("day_prints"))
    # Compare in integers (n / day_prints > num / den) so boundary cases are exact.
    share = Fraction(threshold).limit_denominator(1_000_000)
    return (
        per_user.join(per_day, "day")
        .where(F.col("n_prints") * F.lit(share.denominator) > F.col("day_prints") * F.lit(share.numerator))
        .select(
            "user_id",
            "day",
            "n_prints",
            "day_prints",
            (F.col("n_prints") / F.col("day_prints")).alias("share"),
        )
    )


def run_days_to_first_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and offer: first print day, first tap on or after it, days between."""
    return days_to_first_tap(*read_sources(spark, tables_dir, "prints", "taps"))


def run_user_top_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most-tapped offers."""
    return user_top_offers(*read_sources(spark, tables_dir, "taps"))


def run_hot_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the five users with most rows and their share."""
    names = ("prints", "taps", "pays")
    return hot_user_profile(dict(zip(names, read_sources(spark, tables_dir, *names))))


def run_suspect_bot_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days whose prints exceed 5% of the day's prints."""
    return suspect_bot_users(*read_sources(spark, tables_dir, "prints"))


# DuckDB statements over views prints, taps and pays.
DAYS_TO_FIRST_TAP_SQL = """
WITH p AS (
  SELECT user_id, event_data.value_prop AS value_prop, min(day) AS first_print_day
  FROM prints WHERE user_id IS NOT NULL AND event_data.value_prop IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL),
t AS (
  SELECT user_id, event_data.value_prop AS value_prop, day FROM taps
  WHERE user_id IS NOT NULL AND event_data.value_prop IS NOT NULL AND day IS NOT NULL)
SELECT p.user_id, p.value_prop, p.first_print_day,
       min(t.day) AS first_tap_day,
       CAST(datediff('day', p.first_print_day, min(t.day)) AS BIGINT) AS days_to_tap
FROM p LEFT JOIN t ON t.user_id = p.user_id AND t.value_prop = p.value_prop
                  AND t.day >= p.first_print_day
GROUP BY p.user_id, p.value_prop, p.first_print_day
"""

USER_TOP_OFFERS_SQL = """
WITH c AS (
  SELECT user_id, event_data.value_prop AS value_prop, count(*) AS n_taps FROM taps
  WHERE user_id IS NOT NULL AND event_data.value_prop IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
              ORDER BY n_taps DESC, value_prop) AS INTEGER) AS rank FROM c)
SELECT user_id, rank, value_prop, n_taps FROM r WHERE rank <= 3
"""

HOT_USER_PROFILE_SQL = """
WITH e AS (
  SELECT 'prints' AS source, user_id FROM prints
  UNION ALL SELECT 'taps', user_id FROM taps
  UNION ALL SELECT 'pays', user_id FROM pays),
tot AS (SELECT source, count(*) AS n FROM e GROUP BY source),
c AS (SELECT source, user_id, count(*) AS n_rows FROM e WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY n_rows DESC, user_id)
                     AS INTEGER) AS rank FROM c)
SELECT r.source, r.rank, r.user_id, r.n_rows, r.n_rows / tot.n AS share
FROM r JOIN tot USING (source) WHERE r.rank <= 5
"""

SUSPECT_BOT_USERS_SQL = """
WITH u AS (
  SELECT user_id, day, count(*) AS n_prints FROM prints
  WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
d AS (SELECT day, CAST(sum(n_prints) AS BIGINT) AS day_prints FROM u GROUP BY day)
SELECT u.user_id, u.day, u.n_prints, d.day_prints, u.n_prints / d.day_prints AS share
FROM u JOIN d USING (day) WHERE u.n_prints > 0.05 * d.day_prints
"""
