"""The fan-out joins of the feature query.

Both joins multiply rows on purpose: a pay with ``k`` same-day taps forms ``k`` pairs and a
print with ``n`` same-day taps yields ``max(n, 1)`` rows.  Joining raw rows would shuffle
every duplicate and put a hot key's whole fan-out into one join task.  Instead both sides
are first reduced to one row per distinct key (with a multiplicity), joined, and only then
expanded back to rows with ``explode``, in chunks that are dealt over all tasks first.  The result
is the same multiset; the shuffled data is the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators.history import keys_present
from carousel_analytics.operators.windows import filter_history, filter_label_week
from carousel_analytics.windows import FeatureWindows

LABEL_KEYS = ["user_id", "value_prop", "position", "day"]


# Largest number of copies expanded from one array; a row with more copies is expanded in several
# chunks, each in the task it is dealt to, so a hot key's rows come from many tasks.
COPY_CHUNK = 1 << 12


def replicate(df: DataFrame, copies: str, index_col: str | None = None) -> DataFrame:
    """Each row repeated ``copies`` times (a positive count column, then dropped).

    The copies are produced chunk by chunk (at most ``COPY_CHUNK`` per generated array), so
    memory per row stays bounded however large the count.  Rows and chunks are dealt over the tasks
    by all their columns, as a join leaves all rows of a key in one task.  ``index_col`` keeps the copy
    number (1 .. count).
    """
    n = F.col(copies).cast("long")
    chunk = F.lit(COPY_CHUNK).cast("long")
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    ).repartition(*df.columns, "_chunk")
    size = F.least(chunk, n - F.col("_chunk") * chunk)
    out = chunked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    if index_col:
        out = out.withColumn(index_col, F.col("_chunk") * chunk + F.col("_copy"))
    return out.drop("_chunk", "_copy", copies)


def label_week_counts(prints: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """Label-window prints per distinct key, with the number of same-day taps.

    Returns ``user_id, value_prop, position, day, n_prints, n_taps``.  Taps with a NULL key
    can match nothing and are dropped before the shuffle; prints keep NULL keys (they still
    produce rows) and, being grouped apart from the taps, never match.
    """
    p = (
        filter_label_week(flatten_event_data(prints), "day", w)
        .groupBy(*LABEL_KEYS)
        .agg(F.count(F.lit(1)).alias("n_prints"))
    )
    t = (
        filter_label_week(flatten_event_data(taps), "day", w)
        .where(keys_present(LABEL_KEYS))
        .groupBy(*LABEL_KEYS)
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )
    return p.join(t, LABEL_KEYS, "left").select(
        *LABEL_KEYS, "n_prints", F.coalesce("n_taps", F.lit(0)).alias("n_taps")
    )


def tap_labels(prints: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """One row per label-window print and matching same-day tap, or one row if none.

    ``bol_tap_same_day`` is 1 for matched rows.  Keys match exactly; NULL matches nothing.
    """
    counts = label_week_counts(prints, taps, w).withColumn(
        "_n", F.col("n_prints") * F.greatest(F.col("n_taps"), F.lit(1))
    )
    return replicate(
        counts.select(
            *LABEL_KEYS,
            (F.col("n_taps") > 0).cast("long").alias("bol_tap_same_day"),
            "_n",
        ),
        "_n",
    )


def attribute_pays(pays: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """Every (history pay, history tap) pair of the same user, offer and day.

    The tap's slot is not compared; it is returned as ``tap_position``.  Identical pays and
    identical (user, offer, day, slot) taps are counted before the join and the pairs are
    re-expanded afterwards, so the join input is the distinct keys only.
    """
    day_keys = ["user_id", "value_prop", "day"]
    pay_rows = (
        filter_history(pays.select("user_id", "value_prop", F.col("pay_date").alias("day"), "total"), "day", w)
        .where(keys_present(day_keys))
        .groupBy(*day_keys, "total")
        .agg(F.count(F.lit(1)).alias("n_pays"))
    )
    tap_rows = (
        filter_history(flatten_event_data(taps), "day", w)
        .where(keys_present(day_keys))
        .groupBy(*day_keys, "position")
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )
    pairs = pay_rows.join(tap_rows, day_keys, "inner").withColumn(
        "_n", F.col("n_pays") * F.col("n_taps")
    )
    return replicate(
        pairs.select(
            F.col("day").alias("pay_date"),
            "user_id",
            "value_prop",
            "total",
            F.col("position").alias("tap_position"),
            "_n",
        ),
        "_n",
    )
