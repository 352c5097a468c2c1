"""Summaries of the feature table: the dashboard view per offer and slot, measure
histograms, drift across pivots, and a reproducible sample.

The summaries work on the compact feature rows (distinct rows with a ``weight``), so the
label fan-out is counted arithmetically instead of being materialised and re-aggregated.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.operators.joins import replicate
from carousel_analytics.plans.backfill import FEATURES_BY_PIVOT_SQL_TEMPLATE, weighted_features_by_pivot
from carousel_analytics.plans.features import CAROUSEL_FEATURES_SQL, features_sql, weighted_features
from carousel_analytics.sources.tables import read_sources

COUNT_MEASURES = ["q_prints_past", "q_taps_past", "q_pays_past"]


def _weighted_mean(col: str) -> F.Column:
    return (F.sum(F.col("weight") * F.col(col).cast("double")) / F.sum("weight")).alias(f"avg_{col}")


def feature_summary(compact: DataFrame) -> DataFrame:
    """Per offer and slot: rows (fan-out included), distinct users, tapped rows, tap rate and
    the mean of each history measure."""
    return (
        compact.groupBy("value_prop", "position")
        .agg(
            F.sum("weight").cast("long").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(F.col("weight") * F.col("bol_tap_same_day")).cast("long").alias("n_tapped"),
            *[_weighted_mean(c) for c in COUNT_MEASURES + ["sum_pays_past"]],
        )
        .select(
            "value_prop",
            "position",
            "n_rows",
            "n_users",
            "n_tapped",
            (F.col("n_tapped") / F.col("n_rows")).alias("tap_rate"),
            *[f"avg_{c}" for c in COUNT_MEASURES + ["sum_pays_past"]],
        )
    )


def feature_histograms(compact: DataFrame, cap: int = 10) -> DataFrame:
    """Rows per measure and value, values of ``cap`` or more sharing the top bucket."""
    stacked = compact.select(
        "weight",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.least(F.col(m), F.lit(cap)).cast("long").alias("bucket"))
                    for m in COUNT_MEASURES
                ]
            )
        ).alias("m"),
    )
    return stacked.groupBy(F.col("m.measure").alias("measure"), F.col("m.bucket").alias("bucket")).agg(
        F.sum("weight").cast("long").alias("n_rows")
    )


def feature_summary_by_pivot(compact: DataFrame) -> DataFrame:
    """Per pivot and offer: rows, tapped rows, tap rate and mean history counts."""
    return (
        compact.groupBy("pivot_date", "value_prop")
        .agg(
            F.sum("weight").cast("long").alias("n_rows"),
            F.sum(F.col("weight") * F.col("bol_tap_same_day")).cast("long").alias("n_tapped"),
            *[_weighted_mean(c) for c in COUNT_MEASURES],
        )
        .select(
            "pivot_date",
            "value_prop",
            "n_rows",
            "n_tapped",
            (F.col("n_tapped") / F.col("n_rows")).alias("tap_rate"),
            *[f"avg_{c}" for c in COUNT_MEASURES],
        )
    )


def sample_features(compact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each feature row kept independently with probability ``fraction``.

    The choice is a hash of the row's values and its copy number among identical rows, so
    it is the same on every run with the same seed whatever the partitioning, and repeated
    rows are decided independently.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    scale = 1 << 30
    rows = replicate(compact, "weight", index_col="_copy")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in schemas.FEATURE_COLUMNS], F.col("_copy"))
    return rows.where(F.pmod(h, F.lit(scale)) < F.lit(int(fraction * scale))).select(
        schemas.FEATURE_COLUMNS
    )


def _compact(spark: SparkSession, tables_dir: str, pivot: str) -> DataFrame:
    return weighted_features(*read_sources(spark, tables_dir, "prints", "taps", "pays"), pivot)


def run_feature_summary(spark: SparkSession, tables_dir: str, pivot: str = "2025-04-01") -> DataFrame:
    """Per offer and slot: rows, users, tap rate and mean history of one pivot's features."""
    return feature_summary(_compact(spark, tables_dir, pivot))


def run_feature_histograms(spark: SparkSession, tables_dir: str, pivot: str = "2025-04-01") -> DataFrame:
    """Rows per history measure and value (capped top bucket) of one pivot's features."""
    return feature_histograms(_compact(spark, tables_dir, pivot))


def run_sample_features(
    spark: SparkSession, tables_dir: str, pivot: str = "2025-04-01", fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Reproducible 1% hash sample of one pivot's feature rows."""
    return sample_features(_compact(spark, tables_dir, pivot), fraction, seed)


def run_feature_summary_by_pivot(
    spark: SparkSession, tables_dir: str, start: str = "2025-03-01", end: str = "2025-05-01"
) -> DataFrame:
    """Per pivot and offer: rows, tap rate and mean history counts."""
    compact = weighted_features_by_pivot(
        *read_sources(spark, tables_dir, "prints", "taps", "pays"), start, end
    )
    return feature_summary_by_pivot(compact)


# DuckDB statements over the feature rows; {features} is a feature-row subquery.
FEATURE_SUMMARY_SQL_TEMPLATE = """
SELECT value_prop, position, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       CAST(sum(bol_tap_same_day) AS BIGINT) AS n_tapped,
       sum(bol_tap_same_day) / count(*) AS tap_rate,
       avg(q_prints_past) AS avg_q_prints_past, avg(q_taps_past) AS avg_q_taps_past,
       avg(q_pays_past) AS avg_q_pays_past, avg(CAST(sum_pays_past AS DOUBLE)) AS avg_sum_pays_past
FROM ({features}) GROUP BY value_prop, position
"""

FEATURE_HISTOGRAMS_SQL_TEMPLATE = """
WITH f AS ({features})
SELECT measure, bucket, count(*) AS n_rows FROM (
  SELECT 'q_prints_past' AS measure, CAST(least(q_prints_past, 10) AS BIGINT) AS bucket FROM f
  UNION ALL SELECT 'q_taps_past', CAST(least(q_taps_past, 10) AS BIGINT) FROM f
  UNION ALL SELECT 'q_pays_past', CAST(least(q_pays_past, 10) AS BIGINT) FROM f)
GROUP BY measure, bucket
"""

FEATURE_SUMMARY_BY_PIVOT_SQL_TEMPLATE = """
SELECT pivot_date, value_prop, count(*) AS n_rows,
       CAST(sum(bol_tap_same_day) AS BIGINT) AS n_tapped,
       sum(bol_tap_same_day) / count(*) AS tap_rate,
       avg(q_prints_past) AS avg_q_prints_past, avg(q_taps_past) AS avg_q_taps_past,
       avg(q_pays_past) AS avg_q_pays_past
FROM ({features}) GROUP BY pivot_date, value_prop
"""

def _with_features(template: str, features_sql: str) -> str:
    return template.format(features=features_sql)


# Summary per offer and slot of the feature rows of pivot 2025-04-01.
FEATURE_SUMMARY_SQL = _with_features(FEATURE_SUMMARY_SQL_TEMPLATE, CAROUSEL_FEATURES_SQL)

# Measure histograms of the feature rows of pivot 2025-04-01.
FEATURE_HISTOGRAMS_SQL = _with_features(FEATURE_HISTOGRAMS_SQL_TEMPLATE, CAROUSEL_FEATURES_SQL)

# Per pivot and offer summary of the feature rows of pivots 2025-03-01 .. 2025-05-01.
FEATURE_SUMMARY_BY_PIVOT_SQL = _with_features(
    FEATURE_SUMMARY_BY_PIVOT_SQL_TEMPLATE,
    FEATURES_BY_PIVOT_SQL_TEMPLATE.format(start="2025-03-01", end="2025-05-01"),
)


def feature_drift_psi(base: DataFrame, current: DataFrame, cap: int = 10, eps: float = 1e-4) -> DataFrame:
    """Population stability index of each history count between two pivots' feature rows.

    Both inputs are compact feature rows (with ``weight``).  Each measure is bucketed like
    ``feature_histograms`` (values of ``cap`` or more share a bucket); with ``b`` and ``c``
    the bucket shares in the base and current rows (floored at ``eps``),
    ``psi = sum((c - b) * ln(c / b))``.  Values above about 0.2 are usually read as drift.
    """
    h_base = feature_histograms(base, cap).withColumnRenamed("n_rows", "n_base")
    h_cur = feature_histograms(current, cap).withColumnRenamed("n_rows", "n_current")
    joined = h_base.join(h_cur, ["measure", "bucket"], "full").na.fill(0, ["n_base", "n_current"])
    totals = joined.groupBy("measure").agg(
        F.sum("n_base").alias("t_base"), F.sum("n_current").alias("t_current")
    )
    shares = joined.join(totals, "measure").select(
        "measure",
        F.greatest(F.col("n_base") / F.col("t_base"), F.lit(eps)).alias("b"),
        F.greatest(F.col("n_current") / F.col("t_current"), F.lit(eps)).alias("c"),
        "t_base",
        "t_current",
    )
    return shares.groupBy("measure").agg(
        F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"),
        F.first("t_base").cast("long").alias("n_rows_base"),
        F.first("t_current").cast("long").alias("n_rows_current"),
    )


def run_feature_drift_psi(
    spark: SparkSession, tables_dir: str, base_pivot: str = "2025-04-01", current_pivot: str = "2025-04-15"
) -> DataFrame:
    """Population stability index of the history counts between two pivots."""
    srcs = read_sources(spark, tables_dir, "prints", "taps", "pays")
    return feature_drift_psi(weighted_features(*srcs, base_pivot), weighted_features(*srcs, current_pivot))


# Drift of the history counts from pivot 2025-04-01 to pivot 2025-04-15.
FEATURE_DRIFT_PSI_SQL = f"""
WITH hb AS ({FEATURE_HISTOGRAMS_SQL_TEMPLATE.format(features=CAROUSEL_FEATURES_SQL)}),
hc AS ({FEATURE_HISTOGRAMS_SQL_TEMPLATE.format(features=features_sql("2025-04-15"))}),
j AS (
  SELECT coalesce(hb.measure, hc.measure) AS measure, coalesce(hb.n_rows, 0) AS nb,
         coalesce(hc.n_rows, 0) AS nc
  FROM hb FULL JOIN hc ON hb.measure = hc.measure AND hb.bucket = hc.bucket),
t AS (SELECT measure, sum(nb) AS tb, sum(nc) AS tc FROM j GROUP BY measure),
s AS (
  SELECT j.measure, greatest(nb / tb, 0.0001) AS b, greatest(nc / tc, 0.0001) AS c, tb, tc
  FROM j JOIN t USING (measure))
SELECT measure, sum((c - b) * ln(c / b)) AS psi, CAST(max(tb) AS BIGINT) AS n_rows_base,
       CAST(max(tc) AS BIGINT) AS n_rows_current
FROM s GROUP BY measure
"""
