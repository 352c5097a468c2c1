"""What the tap model needs and gives on the day it scores: history measures of every user,
offer and slot, and the order of each user's next carousel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import zero_fill
from carousel_analytics.operators import models
from carousel_analytics.operators.history import OFFER_KEYS, SLOT_KEYS
from carousel_analytics.plans.features import MEASURES, offer_pay_history, slot_history, weighted_features
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import FeatureWindows, parse_date


def serving_feature_snapshot(
    prints: DataFrame, taps: DataFrame, pays: DataFrame, scoring_day: str | dt.date, history_weeks: int = 3
) -> DataFrame:
    """The history measures of every user, offer and slot seen in the weeks before a day.

    They equal those of the training rows whose label week begins on that day.
    """
    label_end = parse_date(scoring_day) + dt.timedelta(days=7)
    w = FeatureWindows(label_end, 1, history_weeks)
    rows = slot_history(prints, taps, w).join(offer_pay_history(pays, taps, w), OFFER_KEYS, "left")
    return zero_fill(rows, MEASURES).select(
        *SLOT_KEYS, *[F.col(m).cast(schemas.FEATURES[m].dataType).alias(m) for m in MEASURES]
    )


def next_carousel(snapshot: DataFrame, coefficients) -> DataFrame:
    """Each user's offers, the likeliest tap first; an offer counts with its best slot.

    The ranking sorts one row per offer of a user, however many events the user has.
    """
    scored = snapshot.withColumn("score", models.tap_probability(coefficients))
    best = scored.groupBy("user_id", "value_prop").agg(F.max("score").alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "value_prop")
    slot = (F.row_number().over(order) - 1).cast("long")
    return best.select("user_id", "value_prop", slot.alias("slot"), "score")


def run_serving_feature_snapshot(
    spark: SparkSession, tables_dir: str, scoring_day: str = "2025-04-15"
) -> DataFrame:
    """History measures of every user, offer and slot on the day the model scores."""
    return serving_feature_snapshot(*read_sources(spark, tables_dir, "prints", "taps", "pays"), scoring_day)


def run_next_carousel(
    spark: SparkSession, tables_dir: str, train_pivot: str = "2025-04-01", scoring_day: str = "2025-04-15"
) -> DataFrame:
    """The order of every user's next carousel by predicted tap probability."""
    sources = read_sources(spark, tables_dir, "prints", "taps", "pays")
    coefficients = models.fit_tap_model(weighted_features(*sources, train_pivot))
    return next_carousel(serving_feature_snapshot(*sources, scoring_day), coefficients)


SERVING_FEATURE_SNAPSHOT_SQL = """
WITH e AS (
  SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day, 1 AS p, 0 AS t
  FROM prints
  UNION ALL
  SELECT user_id, event_data.value_prop, event_data.position, day, 0, 1 FROM taps),
w AS (SELECT * FROM e WHERE day >= DATE '2025-03-25' AND day < DATE '2025-04-15'),
y AS (
  SELECT pays.user_id, pays.value_prop, count(*) AS n, sum(total) AS s
  FROM pays JOIN w ON w.t = 1 AND w.user_id = pays.user_id AND w.value_prop = pays.value_prop
       AND w.day = pays.pay_date
  GROUP BY ALL)
SELECT w.user_id, w.value_prop, w.position, CAST(sum(p) AS BIGINT) AS q_prints_past,
       CAST(sum(t) AS BIGINT) AS q_taps_past, coalesce(any_value(y.n), 0) AS q_pays_past,
       CAST(coalesce(any_value(y.s), 0) AS DECIMAL(28, 2)) AS sum_pays_past
FROM w LEFT JOIN y ON y.user_id = w.user_id AND y.value_prop = w.value_prop
WHERE w.user_id IS NOT NULL AND w.value_prop IS NOT NULL AND w.position IS NOT NULL
GROUP BY w.user_id, w.value_prop, w.position
"""
