"""Existence tests between sources: does a print have a same-day tap, a tap a print, a pay
a tap?

Each side is reduced to distinct keys (with row counts on the probing side) before the
join, so the join is a many-to-one lookup on compact keys and a hot user's duplicates are
combined inside each task first.  NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics.operators.history import keys_present


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys, with a ``_hit`` marker column for outer joins."""
    return df.where(keys_present(keys)).select(*keys).distinct().withColumn("_hit", F.lit(True))


def count_with_match(
    probe: DataFrame,
    probe_keys: list[str],
    target: DataFrame,
    target_keys: list[str],
    group_extra: list[str] = (),
    sums: dict[str, str] | None = None,
) -> DataFrame:
    """Probe rows grouped by key with a ``matched`` flag against the target's keys.

    Returns ``probe_keys + group_extra``, ``n`` (rows), ``matched`` (bool) and any
    ``sums`` (``{output: column}`` summed per key).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for out, col in (sums or {}).items():
        aggs.append(F.sum(col).alias(out))
    grouped = probe.groupBy(*probe_keys, *group_extra).agg(*aggs)
    hits = distinct_keys(target, target_keys)
    for p, t in zip(probe_keys, target_keys):
        if p != t:
            hits = hits.withColumnRenamed(t, p)
    return grouped.join(hits, list(probe_keys), "left").withColumn(
        "matched", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")
