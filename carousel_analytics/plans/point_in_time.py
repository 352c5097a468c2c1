"""Training rows as the model would have seen them.

A feature row built today counts history rows that landed days after the model had to score.  Trained
on them, a model looks better than it will be.  Here each label week's history holds only the files
that had landed when its scoring began; the labels themselves come from all files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import zero_fill
from carousel_analytics.functions.dates import in_range
from carousel_analytics.operators.history import OFFER_KEYS, SLOT_KEYS, keys_present
from carousel_analytics.operators.joins import LABEL_KEYS
from carousel_analytics.plans.backfill import features_table
from carousel_analytics.plans.features import MEASURES
from carousel_analytics.plans.loading import FEATURES_OF_LANDED_LINES_SQL, read_landing
from carousel_analytics.sources.ingest import committed_files, ingest_sources, loaded_table
from carousel_analytics.sources.landing import SourceSpec
from carousel_analytics.sources.tables import product_table_path, storage_root, store_table
from carousel_analytics.sources.versions import COPIES, read_table
from carousel_analytics.windows import FeatureWindows, date_range

SCORING_HOUR = 4


def _pivots_where(pivots: list[dt.date], holds) -> Column:
    """One row for each pivot whose windows satisfy ``holds``."""
    served = [F.when(holds(FeatureWindows(p)), F.lit(p)) for p in pivots]
    return F.explode(F.array_compact(F.array(*served))).alias("pivot_date")


def point_in_time_features(
    prints: DataFrame, taps: DataFrame, pays: DataFrame, pivots: list[dt.date], scoring_hour: int = SCORING_HOUR
) -> DataFrame:
    """Compact feature rows with ``pivot_date`` and ``weight``, whose history had landed in time.

    The inputs carry ``landed_at`` beside the columns of their source.  History counts for a pivot if it
    landed before ``scoring_hour`` on the first day of the label week.  With weekly pivots a history row
    serves three of them at most, and is counted for each before anything is shuffled.
    """

    def in_history(day: str):
        def holds(w: FeatureWindows) -> Column:
            scored = dt.datetime.combine(w.label_start, dt.time(scoring_hour)).isoformat(sep=" ")
            return in_range(day, *w.history_range) & (F.col("landed_at") < F.lit(scored).cast("timestamp_ntz"))

        return _pivots_where(pivots, holds)

    p, t = (
        df.select("user_id", "event_data.value_prop", "event_data.position", "day", "landed_at") for df in (prints, taps)
    )
    in_label = _pivots_where(pivots, lambda w: in_range("day", *w.label_range))
    one, none = F.lit(1), F.lit(0)

    label_taps = t.where(keys_present(LABEL_KEYS)).groupBy(*LABEL_KEYS).agg(F.count(one).alias("n_taps"))
    label = (
        p.select(in_label, *LABEL_KEYS)
        .groupBy("pivot_date", *LABEL_KEYS)
        .agg(F.count(one).alias("n_prints"))
        .join(label_taps, LABEL_KEYS, "left")
    )

    past_taps = t.select(in_history("day"), *LABEL_KEYS)
    slots = (
        p.select(in_history("day"), *SLOT_KEYS, one.alias("p"), none.alias("t"))
        .union(past_taps.select("pivot_date", *SLOT_KEYS, none, one))
        .where(keys_present(SLOT_KEYS))
        .groupBy("pivot_date", *SLOT_KEYS)
        .agg(F.sum("p").alias("q_prints_past"), F.sum("t").alias("q_taps_past"))
    )
    day_keys = ["pivot_date", *OFFER_KEYS, "day"]
    tap_days = past_taps.where(keys_present(day_keys)).groupBy(*day_keys).agg(F.count(one).alias("k"))
    pay_days = (
        pays.select(in_history("pay_date"), *OFFER_KEYS, F.col("pay_date").alias("day"), "total")
        .where(keys_present(day_keys))
        .groupBy(*day_keys)
        .agg(F.count(one).alias("n"), F.sum("total").alias("total"))
    )
    offers = (
        pay_days.join(tap_days, day_keys)
        .groupBy("pivot_date", *OFFER_KEYS)
        .agg(
            F.sum(F.col("n") * F.col("k")).alias("q_pays_past"),
            F.sum(F.col("total") * F.col("k").cast("decimal(20,0)")).cast(schemas.MONEY_SUM).alias("sum_pays_past"),
        )
    )
    rows = label.join(slots, ["pivot_date", *SLOT_KEYS], "left").join(offers, ["pivot_date", *OFFER_KEYS], "left")
    return zero_fill(rows, MEASURES).select(
        "pivot_date",
        *LABEL_KEYS,
        F.col("n_taps").isNotNull().cast("long").alias("bol_tap_same_day"),
        *MEASURES,
        (F.col("n_prints") * F.coalesce("n_taps", one)).alias("weight"),
    )


def read_with_landing_time(spark: SparkSession, spec: SourceSpec, root: str, env: str) -> DataFrame:
    """A loaded source table with the time at which each row's file landed."""
    files = committed_files(spark, root, env).where(F.col("source") == spec.source).select("file_name", "landed_at")
    return read_table(spark, loaded_table(spec, root, env)).join(files, "file_name")


def run_point_in_time_training_set(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-01",
    end: str = "2025-04-26",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Load all landed files, store the training rows of the weekly pivots, and return them as stored.

    A re-run replaces the pivots' earlier rows.
    """
    base = root or f"{storage_root(spark)}/point-in-time"
    lines, specs = read_landing(spark, tables_dir)
    ingest_sources(spark, lines, specs, base, env)
    loaded = {s.source: read_with_landing_time(spark, s, base, env) for s in specs}
    pivots = date_range(start, end)[::7]
    table = features_table(product_table_path(base, env, "point_in_time_training_set"))
    rows = point_in_time_features(loaded["prints"], loaded["taps"], loaded["pays"], pivots)
    store_table(rows.withColumnRenamed("weight", COPIES), table, pivots)
    return read_table(spark, table)


# DuckDB statement over the views landing_lines and source_specs.
POINT_IN_TIME_TRAINING_SET_SQL = (
    FEATURES_OF_LANDED_LINES_SQL.replace("event_data, day FROM", "event_data, day, landed_at FROM").replace(
        "user_id, value_prop FROM pays_lines", "user_id, value_prop, landed_at FROM pays_lines"
    )
    + """
piv AS (
  SELECT CAST(g AS DATE) AS pivot_date, CAST(g AS DATE) - 7 + INTERVAL 4 HOUR AS scored_at
  FROM generate_series(DATE '2025-03-01', DATE '2025-04-26', INTERVAL 7 DAY) t(g)),
p AS (SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day, landed_at FROM prints),
t AS (SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day, landed_at FROM taps),
lp AS (SELECT pivot_date, p.* FROM piv JOIN p ON day >= pivot_date - 7 AND day < pivot_date),
hp AS (SELECT pivot_date, user_id, value_prop, position, count(*) AS n
       FROM piv JOIN p ON day >= pivot_date - 28 AND day < pivot_date - 7 AND landed_at < scored_at GROUP BY ALL),
ht AS (SELECT pivot_date, user_id, value_prop, position, count(*) AS n
       FROM piv JOIN t ON day >= pivot_date - 28 AND day < pivot_date - 7 AND landed_at < scored_at GROUP BY ALL),
hy AS (SELECT pivot_date, y.user_id, y.value_prop, count(*) AS n, sum(y.total) AS s
       FROM piv JOIN pays y ON pay_date >= pivot_date - 28 AND pay_date < pivot_date - 7 AND y.landed_at < scored_at
       JOIN t ON t.user_id = y.user_id AND t.value_prop = y.value_prop AND t.day = pay_date AND t.landed_at < scored_at
       GROUP BY ALL)
SELECT lp.pivot_date, lp.user_id, lp.value_prop, lp.position, lp.day,
       CAST(t.day IS NOT NULL AS BIGINT) AS bol_tap_same_day,
       CAST(coalesce(hp.n, 0) AS BIGINT) AS q_prints_past, CAST(coalesce(ht.n, 0) AS BIGINT) AS q_taps_past,
       CAST(coalesce(hy.n, 0) AS BIGINT) AS q_pays_past, CAST(coalesce(hy.s, 0) AS DECIMAL(28, 2)) AS sum_pays_past
FROM lp
LEFT JOIN t ON t.user_id = lp.user_id AND t.value_prop = lp.value_prop AND t.position = lp.position AND t.day = lp.day
LEFT JOIN hp ON hp.pivot_date = lp.pivot_date AND hp.user_id = lp.user_id
            AND hp.value_prop = lp.value_prop AND hp.position = lp.position
LEFT JOIN ht ON ht.pivot_date = lp.pivot_date AND ht.user_id = lp.user_id
            AND ht.value_prop = lp.value_prop AND ht.position = lp.position
LEFT JOIN hy ON hy.pivot_date = lp.pivot_date AND hy.user_id = lp.user_id AND hy.value_prop = lp.value_prop
"""
)
