"""Declared schemas of the source, product and quarantine tables.

Schemas are explicit: inference would read JSON dates as strings and small CSV ids as
integers, and a wrong guess silently changes join results.
"""

from pyspark.sql import types as T

EVENT_DATA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("value_prop", T.StringType()),
    ]
)

# prints and taps share one layout: one row per impression or tap.
EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_data", EVENT_DATA),
        T.StructField("day", T.DateType()),
    ]
)

PAYS = T.StructType(
    [
        T.StructField("pay_date", T.DateType()),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("value_prop", T.StringType()),
    ]
)

# Column order of a pays CSV file when its header follows the documented layout.
PAYS_HEADER = ["pay_date", "total", "user_id", "value_prop"]

SOURCE_SCHEMAS = {"prints": EVENTS, "taps": EVENTS, "pays": PAYS}

# Date column each source is partitioned and windowed by.
DATE_COLUMNS = {"prints": "day", "taps": "day", "pays": "pay_date"}

MONEY_SUM = T.DecimalType(28, 2)

FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("value_prop", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("bol_tap_same_day", T.LongType()),
        T.StructField("q_prints_past", T.LongType()),
        T.StructField("q_taps_past", T.LongType()),
        T.StructField("q_pays_past", T.LongType()),
        T.StructField("sum_pays_past", MONEY_SUM),
    ]
)

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Feature rows of many pivots, as stored in the pivot-partitioned product table.
PIVOTED_FEATURES = T.StructType([T.StructField("pivot_date", T.DateType())] + FEATURES.fields)
