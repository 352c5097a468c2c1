"""Data-quality profiles of the source tables and the readiness check of a pivot.

The feature query silently drops what it cannot join (NULL keys, NULL dates, stray dates)
and multiplies what repeats, so these reports show how much of each source is affected
before a model is trained on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import normalized_offer
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import FeatureWindows, date_range, parse_date

SOURCES = ("prints", "taps", "pays")


def _flat_keys(name: str, df: DataFrame) -> DataFrame:
    """``source, day, user_id, value_prop, position`` of any source."""
    if name == "pays":
        return df.select(
            F.lit(name).alias("source"),
            F.col("pay_date").alias("day"),
            "user_id",
            "value_prop",
            F.lit(0).cast("long").alias("position"),
        )
    return df.select(
        F.lit(name).alias("source"),
        "day",
        "user_id",
        F.col("event_data.value_prop").alias("value_prop"),
        F.col("event_data.position").alias("position"),
    )


def null_key_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and date value: rows, and rows lacking user, offer or slot."""
    parts = [_flat_keys(n, df) for n, df in sources.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_null_user"),
        F.count(F.when(F.col("value_prop").isNull(), 1)).alias("n_null_offer"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("n_null_position"),
    )


def duplicate_row_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and date value: rows, distinct rows (NULLs equal), and repeats.

    Whole rows are first counted per distinct value; the second aggregation then sees one
    row per distinct row.
    """
    out = None
    for name, df in sources.items():
        date_col = schemas.DATE_COLUMNS[name]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        part = distinct_rows.groupBy(F.col(date_col).alias("day")).agg(
            F.sum("c").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        part = part.select(
            F.lit(name).alias("source"),
            "day",
            "n_rows",
            "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def date_range_profile(
    sources: dict[str, DataFrame], first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Per source: rows dated before ``first``, after ``last``, or without a date."""
    lo, hi = F.lit(parse_date(first)), F.lit(parse_date(last))
    out = None
    for name, df in sources.items():
        d = F.col(schemas.DATE_COLUMNS[name])
        part = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(d < lo, 1)).alias("n_before"),
            F.count(F.when(d > hi, 1)).alias("n_after"),
            F.count(F.when(d.isNull(), 1)).alias("n_null"),
            F.min(d).alias("min_day"),
            F.max(d).alias("max_day"),
        ).select(F.lit(name).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def value_prop_variants(sources: dict[str, DataFrame]) -> DataFrame:
    """Offer names stored in several spellings that differ only in case, surrounding white
    space or Unicode form.

    Spellings are counted first, so the normalisation (a vectorised Python helper, as Spark
    has no Unicode normal-form function) runs once per distinct spelling, not per row.
    """
    names = None
    for name, df in sources.items():
        col = "value_prop" if name == "pays" else "event_data.value_prop"
        part = df.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull())
        names = part if names is None else names.unionByName(part)
    spellings = names.groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = spellings.withColumn("norm", normalized_offer("raw"))
    multi = (
        spellings.groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n_spellings"))
        .where(F.col("n_spellings") >= 2)
        .select("norm")
    )
    return spellings.join(multi, "norm").select("norm", "raw", "n_rows")


def needed_days(pivot: str | dt.date, label_weeks: int = 1, history_weeks: int = 3) -> list[tuple[str, dt.date]]:
    """Source days the features of ``pivot`` read: prints and taps over the whole
    look-back, pays over the history window only."""
    w = FeatureWindows(pivot, label_weeks, history_weeks)
    look = date_range(w.history_start, w.pivot - dt.timedelta(days=1))
    hist = date_range(w.history_start, w.label_start - dt.timedelta(days=1))
    return [("prints", d) for d in look] + [("taps", d) for d in look] + [("pays", d) for d in hist]


def source_readiness(
    spark: SparkSession, sources: dict[str, DataFrame], pivot: str | dt.date,
    label_weeks: int = 1, history_weeks: int = 3,
) -> DataFrame:
    """One row per needed source day: its row count and whether it is missing.

    The calendar of needed days is small and fixed by the window lengths; the counts are a
    grouped count per source restricted to the needed range (a partition filter on
    day-partitioned tables).
    """
    days = needed_days(pivot, label_weeks, history_weeks)
    calendar = spark.createDataFrame(days, "source string, day date")
    lo, hi = min(d for _, d in days), max(d for _, d in days)
    counts = None
    for name, df in sources.items():
        d = F.col(schemas.DATE_COLUMNS[name])
        part = (
            df.where((d >= F.lit(lo)) & (d <= F.lit(hi)))
            .groupBy(d.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("source"), "day", "n_rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return calendar.join(counts, ["source", "day"], "left").select(
        "source", "day", n.alias("n_rows"), (n == 0).alias("is_missing")
    )


def _sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return dict(zip(SOURCES, read_sources(spark, tables_dir, *SOURCES)))


def run_null_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and date: rows lacking user, offer or slot."""
    return null_key_profile(_sources(spark, tables_dir))


def run_duplicate_row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and date: rows, distinct rows and repeats."""
    return duplicate_row_profile(_sources(spark, tables_dir))


def run_date_range_profile(
    spark: SparkSession, tables_dir: str, first: str = "2025-02-01", last: str = "2025-05-02"
) -> DataFrame:
    """Per source: rows dated before or after the expected period or without a date."""
    return date_range_profile(_sources(spark, tables_dir), first, last)


def run_value_prop_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer names stored in several spellings (case, white space, Unicode form)."""
    return value_prop_variants(_sources(spark, tables_dir))


def run_source_readiness(
    spark: SparkSession, tables_dir: str, pivot: str = "2025-04-22"
) -> DataFrame:
    """Rows per needed source day of a pivot, and whether the day is missing."""
    return source_readiness(spark, _sources(spark, tables_dir), pivot)


# DuckDB statements over views prints, taps and pays.
_KEYS = """
  SELECT 'prints' AS source, day, user_id, event_data.value_prop AS value_prop,
         event_data.position AS position FROM prints
  UNION ALL SELECT 'taps', day, user_id, event_data.value_prop, event_data.position FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id, value_prop, 0 FROM pays"""

NULL_KEY_PROFILE_SQL = f"""
SELECT source, day, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE value_prop IS NULL) AS n_null_offer,
       count(*) FILTER (WHERE position IS NULL) AS n_null_position
FROM ({_KEYS}) GROUP BY source, day
"""

DUPLICATE_ROW_PROFILE_SQL = """
WITH d AS (
  SELECT 'prints' AS source, day, count(*) AS c FROM prints GROUP BY day, user_id, event_data
  UNION ALL SELECT 'taps', day, count(*) FROM taps GROUP BY day, user_id, event_data
  UNION ALL SELECT 'pays', pay_date, count(*) FROM pays
  GROUP BY pay_date, total, user_id, value_prop)
SELECT source, day, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeats
FROM d GROUP BY source, day
"""

DATE_RANGE_PROFILE_SQL = """
WITH e AS (
  SELECT 'prints' AS source, day FROM prints UNION ALL SELECT 'taps', day FROM taps
  UNION ALL SELECT 'pays', pay_date FROM pays)
SELECT source, count(*) AS n_rows,
       count(*) FILTER (WHERE day < DATE '2025-02-01') AS n_before,
       count(*) FILTER (WHERE day > DATE '2025-05-02') AS n_after,
       count(*) FILTER (WHERE day IS NULL) AS n_null,
       min(day) AS min_day, max(day) AS max_day
FROM e GROUP BY source
"""

SOURCE_READINESS_SQL = """
WITH cal AS (
  SELECT s.source, CAST(d AS DATE) AS day
  FROM (VALUES ('prints'), ('taps')) s(source),
       generate_series(DATE '2025-03-25', DATE '2025-04-21', INTERVAL 1 DAY) g(d)
  UNION ALL
  SELECT 'pays', CAST(d AS DATE)
  FROM generate_series(DATE '2025-03-25', DATE '2025-04-14', INTERVAL 1 DAY) g(d)),
c AS (
  SELECT 'prints' AS source, day, count(*) AS n FROM prints GROUP BY day
  UNION ALL SELECT 'taps', day, count(*) FROM taps GROUP BY day
  UNION ALL SELECT 'pays', pay_date, count(*) FROM pays GROUP BY pay_date)
SELECT cal.source, cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
       coalesce(c.n, 0) = 0 AS is_missing
FROM cal LEFT JOIN c ON c.source = cal.source AND c.day = cal.day
"""

VALUE_PROP_VARIANTS_SQL = """
WITH r AS (
  SELECT raw, count(*) AS n_rows FROM (
    SELECT event_data.value_prop AS raw FROM prints UNION ALL
    SELECT event_data.value_prop FROM taps UNION ALL SELECT value_prop FROM pays)
  WHERE raw IS NOT NULL GROUP BY raw),
n AS (SELECT lower(regexp_replace(nfc_normalize(raw), '^\\s+|\\s+$', '', 'g')) AS norm, raw, n_rows
      FROM r)
SELECT norm, raw, n_rows FROM n
WHERE norm IN (SELECT norm FROM n GROUP BY norm HAVING count(*) >= 2)
"""
