"""Pivot window filters over flattened prints and taps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.functions.dates import in_range
from carousel_analytics.windows import FeatureWindows


def filter_lookback(df: DataFrame, date_col: str, w: FeatureWindows) -> DataFrame:
    """Rows dated in ``[P - lookback, P)``."""
    return df.where(in_range(date_col, *w.lookback_range))


def filter_label_week(df: DataFrame, date_col: str, w: FeatureWindows) -> DataFrame:
    """Rows dated in the label window ``[P - 7*label_weeks, P)``."""
    return df.where(in_range(date_col, *w.label_range))


def filter_history(df: DataFrame, date_col: str, w: FeatureWindows) -> DataFrame:
    """Rows dated in the history window before the label window."""
    return df.where(in_range(date_col, *w.history_range))


def split_windows(events: DataFrame, w: FeatureWindows) -> DataFrame:
    """The look-back of an events table, flattened and tagged ``label`` or ``history``.

    One scan and one filter on the whole look-back; the tag is a projection, so both halves
    come out of the same pass over the data.
    """
    flat = filter_lookback(flatten_event_data(events), "day", w)
    label_start = F.lit(w.label_start)
    return flat.select(
        F.when(F.col("day") >= label_start, F.lit("label"))
        .otherwise(F.lit("history"))
        .alias("window_name"),
        "user_id",
        "value_prop",
        "position",
        "day",
    )
