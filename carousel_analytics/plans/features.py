"""The carousel feature table.

For a pivot date ``P``, every print of the label window becomes a training row labelled
with whether the user tapped the same offer in the same slot that day, and carries the
user's history for that offer from the window before: prints and taps in the same slot, and
pays attributed to a same-day tap of the offer (in any slot).

Plan shape (all aggregation happens before any join):

* label prints and label taps are counted per ``(user, offer, slot, day)`` and joined on
  that key (one shuffle per side, the join reuses the aggregation's partitioning);
* history prints and taps are unioned and counted per ``(user, offer, slot)`` in one
  grouped aggregation;
* history pays are reduced per ``(user, offer, day)`` and joined to the history taps per
  ``(user, offer, day)``; the pair counts are then summed per ``(user, offer)``;
* the compact label keys are joined to both histories and only at the end expanded to one
  row per print and matching tap.

Keys with a NULL part are removed from the history side before the shuffle since they can
match nothing; label prints keep them and receive zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import flatten_event_data, zero_fill
from carousel_analytics.operators.history import (
    OFFER_KEYS,
    SLOT_KEYS,
    pay_totals,
    daily_pay_pairs,
    keys_present,
    taps_per_day,
)
from carousel_analytics.operators.joins import LABEL_KEYS, label_week_counts, replicate
from carousel_analytics.operators.windows import filter_history
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import FeatureWindows

MEASURES = ["q_prints_past", "q_taps_past", "q_pays_past", "sum_pays_past"]


def slot_history(prints: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """History prints and taps per ``(user, offer, slot)`` in one grouped aggregation."""
    p = filter_history(flatten_event_data(prints), "day", w).select(
        *SLOT_KEYS, F.lit(1).alias("_p"), F.lit(0).alias("_t")
    )
    t = filter_history(flatten_event_data(taps), "day", w).select(
        *SLOT_KEYS, F.lit(0).alias("_p"), F.lit(1).alias("_t")
    )
    return (
        p.unionByName(t)
        .where(keys_present(SLOT_KEYS))
        .groupBy(*SLOT_KEYS)
        .agg(
            F.sum("_p").cast("long").alias("q_prints_past"),
            F.sum("_t").cast("long").alias("q_taps_past"),
        )
    )


def offer_pay_history(pays: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """History pay pairs per ``(user, offer)``: count and amount."""
    pays_hist = filter_history(
        pays.select(*OFFER_KEYS, F.col("pay_date").alias("day"), "total"), "day", w
    )
    taps_hist = taps_per_day(filter_history(flatten_event_data(taps), "day", w))
    return pay_totals(daily_pay_pairs(pays_hist, taps_hist), OFFER_KEYS)


def assemble_features(
    label: DataFrame,
    slots: DataFrame,
    offers: DataFrame,
    expand: bool = True,
) -> DataFrame:
    """Join compact label keys to both histories and expand to one row per output row.

    ``label`` has ``LABEL_KEYS + n_prints, n_taps``; ``slots`` and ``offers`` are keyed by the
    slot and the offer keys.  With ``expand=False`` the
    rows stay compact and carry their multiplicity in a ``weight`` column, which lets
    summaries over the feature table avoid materialising the fan-out.
    """
    joined = (
        label.join(slots, SLOT_KEYS, "left")
        .join(offers, OFFER_KEYS, "left")
        .withColumn("_n", F.col("n_prints") * F.greatest(F.col("n_taps"), F.lit(1)))
    )
    rows = joined.select(
        *LABEL_KEYS,
        (F.col("n_taps") > 0).cast("long").alias("bol_tap_same_day"),
        *MEASURES,
        "_n",
    )
    rows = zero_fill(rows, MEASURES)
    rows = rows.withColumn("sum_pays_past", F.col("sum_pays_past").cast(schemas.MONEY_SUM))
    if not expand:
        return rows.withColumnRenamed("_n", "weight")
    return replicate(rows, "_n")


def project_features(df: DataFrame) -> DataFrame:
    """The nine feature columns, in their documented order and types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURES.fields]
    )


def carousel_features(
    prints: DataFrame,
    taps: DataFrame,
    pays: DataFrame,
    pivot: str | dt.date,
    label_weeks: int = 1,
    history_weeks: int = 3,
) -> DataFrame:
    """The feature rows for one pivot date, in the nine documented columns.

    ``prints`` and ``taps`` have ``user_id, event_data{position, value_prop}, day``;
    ``pays`` has ``pay_date, total, user_id, value_prop``.  The output has no key: a print
    matching ``n`` same-day taps gives ``max(n, 1)`` rows and repeated prints repeat.
    """
    return project_features(
        weighted_features(prints, taps, pays, pivot, label_weeks, history_weeks, expand=True)
    )


def weighted_features(
    prints: DataFrame,
    taps: DataFrame,
    pays: DataFrame,
    pivot: str | dt.date,
    label_weeks: int = 1,
    history_weeks: int = 3,
    expand: bool = False,
) -> DataFrame:
    """The feature rows of one pivot, compact: distinct rows with a ``weight`` count."""
    w = FeatureWindows(pivot, label_weeks, history_weeks)
    label = label_week_counts(prints, taps, w)
    slots = slot_history(prints, taps, w)
    offers = offer_pay_history(pays, taps, w)
    return assemble_features(label, slots, offers, expand=expand)


def run_carousel_features(
    spark, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """Feature rows for ``pivot`` from ``{tables_dir}/{prints,taps,pays}.parquet``."""
    prints, taps, pays = read_sources(spark, tables_dir, "prints", "taps", "pays")
    return carousel_features(prints, taps, pays, pivot)


def run_carousel_features_custom_windows(
    spark,
    tables_dir: str,
    pivot: str | dt.date = "2025-04-15",
    label_weeks: int = 2,
    history_weeks: int = 6,
) -> DataFrame:
    """Feature rows with a wider label window and a longer history."""
    prints, taps, pays = read_sources(spark, tables_dir, "prints", "taps", "pays")
    return carousel_features(prints, taps, pays, pivot, label_weeks, history_weeks)


# DuckDB statement of the feature rows, written independently of the DataFrame plan, over
# views named prints, taps and pays.  Placeholders: pivot, label_start, history_start.
FEATURES_SQL_TEMPLATE = """
WITH p AS (
  SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day
  FROM prints),
t AS (
  SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day
  FROM taps),
label_prints AS (
  SELECT * FROM p WHERE day >= DATE '{label_start}' AND day < DATE '{pivot}'),
label_taps AS (
  SELECT * FROM t WHERE day >= DATE '{label_start}' AND day < DATE '{pivot}'),
hist_prints AS (
  SELECT user_id, value_prop, position, count(*) AS n FROM p
  WHERE day >= DATE '{history_start}' AND day < DATE '{label_start}'
  GROUP BY user_id, value_prop, position),
hist_taps AS (
  SELECT user_id, value_prop, position, count(*) AS n FROM t
  WHERE day >= DATE '{history_start}' AND day < DATE '{label_start}'
  GROUP BY user_id, value_prop, position),
hist_pays AS (
  SELECT y.user_id, y.value_prop, count(*) AS n, sum(y.total) AS s
  FROM pays y JOIN t ON t.user_id = y.user_id AND t.value_prop = y.value_prop
                   AND t.day = y.pay_date
  WHERE y.pay_date >= DATE '{history_start}' AND y.pay_date < DATE '{label_start}'
  GROUP BY y.user_id, y.value_prop)
SELECT lp.user_id, lp.value_prop, lp.position, lp.day,
       CAST(CASE WHEN lt.day IS NULL THEN 0 ELSE 1 END AS BIGINT) AS bol_tap_same_day,
       CAST(coalesce(hp.n, 0) AS BIGINT) AS q_prints_past,
       CAST(coalesce(ht.n, 0) AS BIGINT) AS q_taps_past,
       CAST(coalesce(hy.n, 0) AS BIGINT) AS q_pays_past,
       CAST(coalesce(hy.s, 0) AS DECIMAL(28, 2)) AS sum_pays_past
FROM label_prints lp
LEFT JOIN label_taps lt ON lt.user_id = lp.user_id AND lt.value_prop = lp.value_prop
                       AND lt.position = lp.position AND lt.day = lp.day
LEFT JOIN hist_prints hp ON hp.user_id = lp.user_id AND hp.value_prop = lp.value_prop
                        AND hp.position = lp.position
LEFT JOIN hist_taps ht ON ht.user_id = lp.user_id AND ht.value_prop = lp.value_prop
                      AND ht.position = lp.position
LEFT JOIN hist_pays hy ON hy.user_id = lp.user_id AND hy.value_prop = lp.value_prop
"""


def features_sql(pivot: str, label_weeks: int = 1, history_weeks: int = 3) -> str:
    """The DuckDB feature statement for one pivot and window sizes."""
    w = FeatureWindows(pivot, label_weeks, history_weeks)
    return FEATURES_SQL_TEMPLATE.format(
        pivot=w.pivot, label_start=w.label_start, history_start=w.history_start
    )


# Feature rows for pivot 2025-04-01 with one label week and three history weeks.
CAROUSEL_FEATURES_SQL = features_sql("2025-04-01")

# Feature rows for pivot 2025-04-15 with two label weeks and six history weeks.
CAROUSEL_FEATURES_CUSTOM_WINDOWS_SQL = features_sql("2025-04-15", 2, 6)
