"""Feature rows with offer names normalised before matching, beside the counts under exact
spelling, to measure how much spelling variants split the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import flatten_event_data, normalized_offer, zero_fill
from carousel_analytics.operators.history import OFFER_KEYS, SLOT_KEYS, keys_present
from carousel_analytics.operators.joins import LABEL_KEYS, replicate
from carousel_analytics.operators.windows import filter_label_week
from carousel_analytics.plans.features import MEASURES, offer_pay_history, slot_history
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import FeatureWindows

EXACT = ["q_prints_exact", "q_taps_exact", "q_pays_exact"]


def _normalized_events(events: DataFrame) -> DataFrame:
    name = normalized_offer(F.col("event_data.value_prop"))
    return events.withColumn("event_data", F.col("event_data").withField("value_prop", name))


def canonical_offer_features(
    prints: DataFrame, taps: DataFrame, pays: DataFrame, pivot: str | dt.date
) -> DataFrame:
    """The feature rows of a pivot under normalised offer names.

    ``raw_value_prop`` is the print's own spelling; the ``_exact`` counts are its history when
    names are compared as written.
    """
    w = FeatureWindows(pivot)
    own_taps = _normalized_events(taps)
    label = (
        filter_label_week(flatten_event_data(prints), "day", w)
        .withColumn("raw_value_prop", F.col("value_prop"))
        .groupBy(*LABEL_KEYS, "raw_value_prop")
        .agg(F.count(F.lit(1)).alias("n_prints"))
        .withColumn("value_prop", normalized_offer("value_prop"))
    )
    tapped = (
        filter_label_week(flatten_event_data(own_taps), "day", w)
        .where(keys_present(LABEL_KEYS))
        .groupBy(*LABEL_KEYS)
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )
    own_pays = pays.withColumn("value_prop", normalized_offer("value_prop"))
    exact_slots = slot_history(prints, taps, w).select(
        "user_id",
        F.col("value_prop").alias("raw_value_prop"),
        "position",
        F.col("q_prints_past").alias("q_prints_exact"),
        F.col("q_taps_past").alias("q_taps_exact"),
    )
    exact_pays = offer_pay_history(pays, taps, w).select(
        "user_id", F.col("value_prop").alias("raw_value_prop"), F.col("q_pays_past").alias("q_pays_exact")
    )
    rows = (
        label.join(tapped, LABEL_KEYS, "left")
        .join(slot_history(_normalized_events(prints), own_taps, w), SLOT_KEYS, "left")
        .join(offer_pay_history(own_pays, own_taps, w), OFFER_KEYS, "left")
        .join(exact_slots, ["user_id", "raw_value_prop", "position"], "left")
        .join(exact_pays, ["user_id", "raw_value_prop"], "left")
    )
    measures = [F.col(m).cast(schemas.FEATURES[m].dataType).alias(m) for m in MEASURES]
    compact = zero_fill(rows, ["n_taps", *MEASURES, *EXACT]).select(
        "user_id",
        "value_prop",
        "raw_value_prop",
        "position",
        "day",
        (F.col("n_taps") > 0).cast("long").alias("bol_tap_same_day"),
        *measures,
        *[F.col(c).cast("long").alias(c) for c in EXACT],
        (F.col("n_prints") * F.greatest("n_taps", F.lit(1))).alias("_n"),
    )
    return replicate(compact, "_n")


def run_canonical_offer_features(
    spark: SparkSession, tables_dir: str, pivot: str = "2025-04-01"
) -> DataFrame:
    """Feature rows under normalised offer names, with the counts under exact spelling."""
    return canonical_offer_features(*read_sources(spark, tables_dir, "prints", "taps", "pays"), pivot)


# Offer names in NFC form without surrounding white space, in lower case.
_NAME = """lower(trim(nfc_normalize({0}), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133)
  || chr(160) || chr(8195) || chr(8201) || chr(8239) || chr(12288)))"""

CANONICAL_OFFER_FEATURES_SQL = f"""
WITH p AS (
  SELECT user_id, event_data.value_prop AS raw, {_NAME.format("event_data.value_prop")} AS name,
         event_data.position AS position, day FROM prints),
t AS (
  SELECT user_id, event_data.value_prop AS raw, {_NAME.format("event_data.value_prop")} AS name,
         event_data.position AS position, day FROM taps),
y AS (SELECT user_id, value_prop AS raw, {_NAME.format("value_prop")} AS name, pay_date, total FROM pays),
hp AS (SELECT * FROM p WHERE day >= DATE '2025-03-04' AND day < DATE '2025-03-25'),
ht AS (SELECT * FROM t WHERE day >= DATE '2025-03-04' AND day < DATE '2025-03-25'),
pc AS (SELECT user_id, name, position, count(*) AS n FROM hp GROUP BY ALL),
px AS (SELECT user_id, raw, position, count(*) AS n FROM hp GROUP BY ALL),
tc AS (SELECT user_id, name, position, count(*) AS n FROM ht GROUP BY ALL),
tx AS (SELECT user_id, raw, position, count(*) AS n FROM ht GROUP BY ALL),
yc AS (SELECT y.user_id, y.name, count(*) AS n, sum(total) AS s FROM y JOIN ht
       ON ht.user_id = y.user_id AND ht.name = y.name AND ht.day = y.pay_date GROUP BY ALL),
yx AS (SELECT y.user_id, y.raw, count(*) AS n FROM y JOIN ht
       ON ht.user_id = y.user_id AND ht.raw = y.raw AND ht.day = y.pay_date GROUP BY ALL)
SELECT p.user_id, p.name AS value_prop, p.raw AS raw_value_prop, p.position, p.day,
       CAST(t.day IS NOT NULL AS BIGINT) AS bol_tap_same_day,
       coalesce(pc.n, 0) AS q_prints_past, coalesce(tc.n, 0) AS q_taps_past, coalesce(yc.n, 0) AS q_pays_past,
       CAST(coalesce(yc.s, 0) AS DECIMAL(28, 2)) AS sum_pays_past,
       coalesce(px.n, 0) AS q_prints_exact, coalesce(tx.n, 0) AS q_taps_exact, coalesce(yx.n, 0) AS q_pays_exact
FROM p
LEFT JOIN t ON t.user_id = p.user_id AND t.name = p.name AND t.position = p.position AND t.day = p.day
LEFT JOIN pc ON pc.user_id = p.user_id AND pc.name = p.name AND pc.position = p.position
LEFT JOIN px ON px.user_id = p.user_id AND px.raw = p.raw AND px.position = p.position
LEFT JOIN tc ON tc.user_id = p.user_id AND tc.name = p.name AND tc.position = p.position
LEFT JOIN tx ON tx.user_id = p.user_id AND tx.raw = p.raw AND tx.position = p.position
LEFT JOIN yc ON yc.user_id = p.user_id AND yc.name = p.name
LEFT JOIN yx ON yx.user_id = p.user_id AND yx.raw = p.raw
WHERE p.day >= DATE '2025-03-25' AND p.day < DATE '2025-04-01'
"""
