"""The steps of the feature query as standalone jobs over the source tables.

Each returns the intermediate relation the feature table is built from, for inspection and
for reuse by other pipelines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators import history, joins, windows
from carousel_analytics.sources.tables import read_sources
from carousel_analytics.windows import FeatureWindows


def run_flatten_event_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every print with offer and slot lifted out of ``event_data``."""
    (prints,) = read_sources(spark, tables_dir, "prints")
    return flatten_event_data(prints)


def run_split_windows(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """The taps of a pivot's look-back, tagged ``label`` or ``history``."""
    (taps,) = read_sources(spark, tables_dir, "taps")
    return windows.split_windows(taps, FeatureWindows(pivot))


def run_attribute_pays(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """Every (history pay, same-day history tap of its user and offer) pair."""
    pays, taps = read_sources(spark, tables_dir, "pays", "taps")
    return joins.attribute_pays(pays, taps, FeatureWindows(pivot))


def run_tap_labels(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """Label-week prints with their same-day tap label, one row per matching tap."""
    prints, taps = read_sources(spark, tables_dir, "prints", "taps")
    return joins.tap_labels(prints, taps, FeatureWindows(pivot))


def run_print_history(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """History prints per user, offer and slot."""
    (prints,) = read_sources(spark, tables_dir, "prints")
    return history.print_history(prints, FeatureWindows(pivot))


def run_tap_history(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """History taps per user, offer and slot."""
    (taps,) = read_sources(spark, tables_dir, "taps")
    return history.tap_history(taps, FeatureWindows(pivot))


def run_pay_history(
    spark: SparkSession, tables_dir: str, pivot: str | dt.date = "2025-04-01"
) -> DataFrame:
    """History pay pairs per user and offer: count and amount."""
    pays, taps = read_sources(spark, tables_dir, "pays", "taps")
    return history.pay_history(pays, taps, FeatureWindows(pivot))


# DuckDB statements of the steps for pivot 2025-04-01 (history 03-04 .. 03-24, label week
# 03-25 .. 03-31), over views prints, taps and pays.
_FLAT = """
  SELECT user_id, event_data.value_prop AS value_prop, event_data.position AS position, day
  FROM {table}"""

FLATTEN_EVENT_DATA_SQL = _FLAT.format(table="prints")

SPLIT_WINDOWS_SQL = f"""
SELECT CASE WHEN day >= DATE '2025-03-25' THEN 'label' ELSE 'history' END AS window_name,
       user_id, value_prop, position, day
FROM ({_FLAT.format(table="taps")})
WHERE day >= DATE '2025-03-04' AND day < DATE '2025-04-01'
"""

ATTRIBUTE_PAYS_SQL = f"""
SELECT y.pay_date, y.user_id, y.value_prop, y.total, t.position AS tap_position
FROM pays y JOIN ({_FLAT.format(table="taps")}) t
  ON t.user_id = y.user_id AND t.value_prop = y.value_prop AND t.day = y.pay_date
WHERE y.pay_date >= DATE '2025-03-04' AND y.pay_date < DATE '2025-03-25'
"""

TAP_LABELS_SQL = f"""
WITH p AS ({_FLAT.format(table="prints")}), t AS ({_FLAT.format(table="taps")})
SELECT p.user_id, p.value_prop, p.position, p.day,
       CAST(CASE WHEN t.day IS NULL THEN 0 ELSE 1 END AS BIGINT) AS bol_tap_same_day
FROM p LEFT JOIN t
  ON t.user_id = p.user_id AND t.value_prop = p.value_prop AND t.position = p.position
 AND t.day = p.day AND t.day >= DATE '2025-03-25' AND t.day < DATE '2025-04-01'
WHERE p.day >= DATE '2025-03-25' AND p.day < DATE '2025-04-01'
"""

PRINT_HISTORY_SQL = f"""
SELECT user_id, value_prop, position, count(*) AS q_prints_past
FROM ({_FLAT.format(table="prints")})
WHERE day >= DATE '2025-03-04' AND day < DATE '2025-03-25'
GROUP BY user_id, value_prop, position
"""

TAP_HISTORY_SQL = f"""
SELECT user_id, value_prop, position, count(*) AS q_taps_past
FROM ({_FLAT.format(table="taps")})
WHERE day >= DATE '2025-03-04' AND day < DATE '2025-03-25'
GROUP BY user_id, value_prop, position
"""

PAY_HISTORY_SQL = f"""
SELECT y.user_id, y.value_prop, count(*) AS q_pays_past,
       CAST(coalesce(sum(y.total), 0) AS DECIMAL(28, 2)) AS sum_pays_past
FROM pays y JOIN ({_FLAT.format(table="taps")}) t
  ON t.user_id = y.user_id AND t.value_prop = y.value_prop AND t.day = y.pay_date
WHERE y.pay_date >= DATE '2025-03-04' AND y.pay_date < DATE '2025-03-25'
GROUP BY y.user_id, y.value_prop
"""
