"""Shards of nearly equal size for training, cut from one ordered line of documents.

Equal texts stay together: they are one atomic group.  The groups stand in the order of a hash
of their text, and each shard takes a contiguous stretch of that line.  The smallest capacity
that lets the wanted number of shards hold everything is found by binary search; a capacity is
checked by filling shards greedily.  The cuts then go as close to equal shares as that capacity
allows.

The line can have billions of groups, so the search first works on its cells: the line is
divided into a fixed number of equal hash ranges, whose sizes are summed on the cluster.  Groups
heavier than such a range should be are cells of their own.  Only cells in which a cut can fall are then divided again, until the cuts lie between single groups.
What the driver holds is the list of cells, which the number of shards bounds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import stored, table

CELLS = 4096  # of the first division
SPLIT = 16  # new cells for each that is divided again
PROBES = 9  # capacities whose cuts are looked at together
ROW_OVERHEAD = 16  # bytes that each document takes beside its text
SLOT_ROWS = 50_000  # documents that are numbered together, about


def greedy_cuts(ends: np.ndarray, shards: int, capacity: int) -> np.ndarray | None:
    """Where shards of at most this capacity end, each filled as far as it goes; None if too few.

    ends: the running total of the atomic sizes.
    """
    cuts, filled = np.empty(shards, np.int64), 0
    for k in range(shards):
        cuts[k] = np.searchsorted(ends, filled + capacity, "right")
        filled = int(ends[cuts[k] - 1]) if cuts[k] else 0
    return cuts if filled == int(ends[-1]) else None


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The least capacity at which contiguous shards hold all atomic sizes."""
    sizes = np.diff(ends, prepend=0)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(ends: np.ndarray, shards: int, capacity: int, asked: list[float] | None = None) -> np.ndarray:
    """Cuts within the capacity that are as close to equal shares as it allows.

    asked: takes up the running totals that decided a cut and that no atomic size ends at.
    """
    total = int(ends[-1])

    def ask(*values: float):
        if asked is not None:
            asked.extend(x for x in values if 0 < x < total and ends[np.searchsorted(ends, x, "left")] != x)

    # The first place at which each cut leaves no more than the later shards can hold.
    starts = np.concatenate([[0], ends])
    earliest, left = np.empty(shards, np.int64), len(ends)
    needs = np.full(shards, total)  # the running total that each earliest cut must reach
    for k in range(shards - 1, -1, -1):
        earliest[k] = left
        need = int(starts[left]) - capacity
        left = int(np.searchsorted(starts, need, "left"))
        if k:
            needs[k - 1] = need
    cuts, at = np.empty(shards, np.int64), 0
    for k in range(shards):
        latest = int(np.searchsorted(starts, int(starts[at]) + capacity, "right")) - 1
        share = total * (k + 1) / shards
        ask(share)
        near = int(np.searchsorted(starts, share))
        if near and share - starts[near - 1] < starts[min(near, len(ends))] - share:
            near -= 1
        if near < earliest[k]:
            ask(*needs[k:-1].tolist())
        if near > latest:
            ask(int(starts[at]) + capacity)
        at = cuts[k] = min(max(near, int(earliest[k]), at), latest)
    return cuts


def _sizes(groups: DataFrame, edges: np.ndarray, wanted: np.ndarray) -> dict[int, tuple[int, int]]:
    """Bytes and groups in each wanted cell that has any; a cell starts at its edge."""
    bounds = groups.sparkSession.sparkContext.broadcast((edges, wanted))

    @F.pandas_udf("int")
    def cell(place: pd.Series) -> pd.Series:
        starts, asked = bounds.value
        cells = np.searchsorted(starts, place.to_numpy(), "right") - 1
        return pd.Series(np.where(asked[cells], cells, -1))

    cells = groups.select(cell("place").alias("cell"), "bytes").filter("cell >= 0")
    rows = cells.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    return {r.cell: (r.bytes, r.n) for r in rows.collect()}


def _heavy(groups: DataFrame) -> np.ndarray:
    """The places of the groups that hold more than a cell's share of all bytes: fewer than there are cells."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    return np.array([r.place for r in groups.filter(F.col("bytes") > total // CELLS).select("place").collect()], np.int64)


def _walk(ends: np.ndarray, many: np.ndarray, shards: int, capacity: int) -> tuple[bool, set[int]]:
    """Whether shards of this capacity could hold everything if cells of many groups were cut anywhere.

    Also gives the cells in which the greedy cuts can fall: those between the cuts at the cells'
    edges and the cuts anywhere.  Where a heavy group sets the two far apart, only the outer cells
    count, since the ones between are settled by the cuts before them.
    """
    low, high, touched = 0, 0, set()
    total = int(ends[-1])
    for _ in range(shards):
        first, last = (int(np.searchsorted(ends, x + capacity, "left")) for x in (low, high))
        touched.update(range(first, last + 1) if last - first <= 2 * shards else (first, last))
        at = int(np.searchsorted(ends, low + capacity, "right"))
        low = int(ends[at - 1]) if at else 0
        if high + capacity >= total:
            high = total
        elif many[last]:
            high += capacity
        else:
            at = int(np.searchsorted(ends, high + capacity, "right"))
            high = int(ends[at - 1]) if at else 0
    return high == total, touched


def _least_possible(ends: np.ndarray, many: np.ndarray, shards: int, most: int) -> int:
    """The least capacity that no division of the cells could undercut."""
    low, high = -(-int(ends[-1]) // shards), most
    while low < high:
        middle = (low + high) // 2
        if _walk(ends, many, shards, middle)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def cut_places(groups: DataFrame, shards: int) -> list[int]:
    """The place at which each shard but the first starts.

    groups: (place, bytes), one row for each atomic group; places are whole numbers of 62 bits.
    """
    return search_cuts(lambda edges, wanted: _sizes(groups, edges, wanted), _heavy(groups), shards)


def search_cuts(sizes_of: Callable, heavy: np.ndarray, shards: int) -> list[int]:
    """The cuts, from the sizes of cells alone: sizes_of gives those of the wanted cells.

    Heavy groups are cells of their own from the start.  The smallest capacity lies between the one
    that cuts at the cells' edges reach and the one that cuts anywhere would reach.  The cells
    around the cuts of some capacities in that range are divided until both are equal, then those
    around the even cuts.
    """
    top = 1 << 62
    edges = np.unique(np.concatenate([np.arange(CELLS, dtype=np.int64) * (top // CELLS), heavy, heavy + 1]))
    edges = edges[edges < top]
    sizes, number = np.zeros(len(edges), np.int64), np.zeros(len(edges), np.int64)
    wanted = np.ones(len(edges), bool)
    while True:
        for k, (size, n) in sizes_of(edges, wanted).items():
            sizes[k], number[k] = size, n
        if not number.any():
            return []
        ends, many = np.cumsum(sizes), number > 1
        capacity = smallest_capacity(ends, shards)
        least = _least_possible(ends, many, shards, capacity)
        if least < capacity:
            touched = set().union(*[_walk(ends, many, shards, int(c))[1] for c in np.linspace(least, capacity, PROBES)])
        else:
            asked: list[float] = []
            cuts = even_cuts(ends, shards, capacity, asked)
            touched = set(np.searchsorted(ends, asked, "left").tolist())
        again = np.array(sorted(c for c in touched if c < len(edges) and many[c]), np.int64)
        if not len(again):
            return [int(edges[c]) if c < len(edges) else top for c in cuts[:-1]]
        widths = np.diff(np.append(edges, top))[again]
        steps = np.maximum(1, widths // SPLIT)
        fine = edges[again][:, None] + np.arange(SPLIT, dtype=np.int64) * steps[:, None]
        fine = fine[fine < (edges[again] + widths)[:, None]]
        old, old_sizes, old_number = edges, sizes, number
        edges = np.union1d(old, fine)
        wanted = np.isin(edges, fine)
        sizes, number = np.zeros(len(edges), np.int64), np.zeros(len(edges), np.int64)
        kept = np.searchsorted(edges, old)
        sizes[kept], number[kept] = old_sizes, old_number
        sizes[wanted], number[wanted] = 0, 0


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each document.

    The size is that of the text in UTF-8 and a fixed overhead; a null text counts as empty.
    Slots number the documents of a shard from 0 without gaps.  An empty table has no shards.
    """
    spark = docs.sparkSession
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(body), 2).alias("place"),
    )
    rows = stored(rows, "shard-rows")
    groups = stored(rows.groupBy("place").agg(F.sum("size").alias("bytes")), "shard-groups")
    cuts = cut_places(groups, shards)
    shard = sum([(F.col("place") >= c).cast("int") for c in cuts], F.lit(0))
    # Documents are numbered in many small bins, and the bins' totals give each bin its offset.
    n_bins = max(8, rows.count() // SLOT_ROWS * 2)
    rows = rows.withColumn("shard", shard).withColumn("bin", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_bins)))
    bins = rows.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n"))
    before = "sum(n) OVER (PARTITION BY shard ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    bins = bins.select("shard", "bin", F.coalesce(F.expr(before), F.lit(0)).alias("offset"))
    within = F.expr("row_number() OVER (PARTITION BY shard, bin ORDER BY doc_id) - 1")
    return (
        rows.withColumn("within", within)
        .join(bins, ["shard", "bin"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).cast("long").alias("slot"))
    )


def run_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = assign(table(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
