"""The trie of all conversations: how much of them is shared, turn by turn.

A node is a sequence of first turns that some conversation starts with.  Training on the shared part
once, instead of once for each conversation, saves its words; the trie says how many and where.

Conversations are put in the order of their turns and dealt to shards by ranges of that order, so
that a first turn or a whole conversation that occurs very often spreads over many shards.  Each
shard writes its trie as balanced parentheses (``parentheses``): where a node closes delimits its
subtree, pairs "()" are its leaves, and running sums over the nodes give conversations and savings.
The nodes on the border of two shards belong to both.  Their figures are sums, which are put together
afterwards.

Turns are ordered by number (null first), then role, then text; null roles and texts are empty ones.
Turns without a conversation id belong to no conversation.  Turns are told apart by their 128-bit
digests.  A task holds the digests of a shard, 24 bytes a turn, and never the texts; a single
conversation must fit in one task in that form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carousel_analytics.llm.parentheses import Parentheses
from carousel_analytics.llm.storage import stored

SHARD_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
IDS_AT_ONCE = 4_000  # ids of a border node in one row
NODES = (
    "shard int, node long, parent long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, parent_conv_id long, border binary, ids array<string>"
)


def in_order() -> Column:
    """The place of a turn in its conversation, from 1."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    return F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), *text))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, keys, words): the digests of each conversation's turns, and the words in their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        in_order().alias("n"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "key", "words"))).alias("turns"))
    return rows.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.words").alias("words"))


def _shared(a: str, b: str) -> Column:
    """How many first turns two conversations share; -1 if one is missing."""
    same = F.concat(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.array(F.lit(False)))
    return F.coalesce(F.array_position(same, F.lit(False)) - 1, F.lit(-1)).cast("long")


def _in_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """The conversations in order, with the number of turns that each shard shares with its neighbours."""
    size = paths.agg(F.coalesce(F.sum(F.size("keys") + 1), F.lit(0))).first()[0]
    ranged = paths.repartitionByRange(size // shard_turns + 1, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("row")), "ordered")
    edges = ranged.groupBy("shard").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
    order = Window.orderBy("shard")  # one row for each shard
    edges = edges.select("*", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    return ranged.join(edges.select("shard", _shared("previous", "first").alias("before"), _shared("last", "next").alias("after")), "shard")


def _sha256(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard's trie."""
    shard = shard.sort_by("row").combine_chunks()
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    conv_ids = shard["conv_id"].to_numpy()
    length = pc.list_value_length(shard["keys"]).to_numpy().astype(np.int64)
    begin = np.cumsum(length) - length
    keys = np.frombuffer(b"".join(pc.list_flatten(shard["keys"]).to_pylist()), np.dtype((np.void, 16)))
    words = pc.list_flatten(shard["words"]).to_numpy()

    # A turn is shared if it and all turns before it equal those of the conversation above.
    row = np.repeat(np.arange(len(length)), length)
    turn = np.arange(len(row)) - begin[row]
    other = begin[np.maximum(row - 1, 0)] + turn
    comparable = (row > 0) & (turn < length[np.maximum(row - 1, 0)])
    same = comparable.copy()
    same[comparable] = keys[np.flatnonzero(comparable)] == keys[other[comparable]]
    shared = length.copy()
    np.minimum.at(shared, row[~same], turn[~same])
    shared[0] = 0

    # Each conversation closes what it doesn't share with the one above and opens the rest.
    closing = np.append(length[:-1] - shared[1:], length[-1] + 1)
    opening = length - shared
    runs = np.column_stack([opening, closing]).ravel()
    bits = np.concatenate([[1], np.repeat(np.tile([1, 0], len(length)), runs)])
    tree = Parentheses(bits)
    end = tree.subtree_ends()

    new = turn >= shared[row]
    n = int(new.sum()) + 1
    nodes = np.arange(n)
    depth = np.append(0, turn[new] + 1)
    weight = np.append(0, words[new])
    first_row = np.append(0, row[new])  # the conversation that opened the node
    last_node = np.cumsum(opening)  # where each conversation ends
    by_depth = np.sort(depth * n + nodes)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + nodes) - 1] % n
    parent[0] = -1

    def in_subtrees(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[nodes]

    # A node on the first path may have been counted by the shard before, one on the last path may go on.
    on_first = nodes <= length[0]
    on_last = (nodes <= last_node[-1]) & (end > last_node[-1])
    inherited = on_first & (depth <= before)
    passed_on = on_last & (depth <= after)
    leaf = (end == nodes + 1) & ~passed_on
    n_convs = in_subtrees(np.bincount(last_node, minlength=n))
    saved = in_subtrees(n_convs * weight - np.where(inherited, 0, weight))
    children = np.bincount(parent[(depth > 0) & ~inherited], minlength=n)
    spans = np.column_stack([first_row, first_row + n_convs]).ravel()
    least = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), spans)[::2]

    border = inherited | passed_on
    names: list[bytes | None] = [None] * n
    for own, k in ((on_first, 0), (on_last, len(length) - 1)):
        name = hashlib.md5()
        for node in np.flatnonzero(own & border):
            if depth[node]:
                name.update(keys[begin[k] + depth[node] - 1].tobytes())
            names[node] = name.digest()
    ends: list[str | None] = [hashlib.sha256().hexdigest()] * n
    ids: list[list[str] | None] = [None] * n
    starts = np.flatnonzero(np.append(True, np.diff(last_node) > 0))
    for a, b in zip(starts, np.append(starts[1:], len(length))):
        node, own = last_node[a], conv_ids[a:b]
        if border[node]:
            ids[node] = [",".join(map(str, own[i : i + IDS_AT_ONCE].tolist())) for i in range(0, len(own), IDS_AT_ONCE)]
        else:
            ends[node] = _sha256(own)
    number = np.full(n, shard["shard"][0].as_py(), np.int32)
    columns = [number, nodes, parent, depth, least, n_convs, children, in_subtrees(leaf), saved]
    above = pa.array(least[parent], pa.int64(), mask=parent < 0)
    return pa.table(
        [*map(pa.array, columns), pa.array(ends), above, pa.array(names, pa.binary()), pa.array(ids, pa.list_(pa.string()))],
        names=[c.split()[0] for c in NODES.split(", ")],
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each border node's ids, which arrive node by node and in order."""
    border, digest = None, None
    for batch in batches:
        for name, ids in zip(batch.column("border"), batch.column("ids")):
            if name.as_py() != border:
                if border is not None:
                    yield pa.RecordBatch.from_pydict({"border": [border], "ends": [digest.hexdigest()]})
                border, digest = name.as_py(), hashlib.sha256(ids.as_py().encode())
            else:
                digest.update(b"," + ids.as_py().encode())
    if border is not None:
        yield pa.RecordBatch.from_pydict({"border": [border], "ends": [digest.hexdigest()]})


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    conv_id: the smallest id of the conversations that start with it.  depth: its turns.
    parent_conv_id: the conv_id of the sequence without its last turn.  n_convs: conversations that
    start with it.  n_children: sequences of one more turn.  n_leaves: sequences from here on that none
    continues.  saved_tokens: words saved if each sequence from here on is read once.  ends_sha256: hash
    of the ids, in order, of the conversations that end here.

    ``paths`` comes from ``conversation_paths``; a conversation may have no turns.  Without
    conversations there are no rows.
    """
    nodes = stored(_in_shards(paths, shard_turns).groupBy("shard").applyInArrow(_shard_nodes, NODES), "trie")
    shared = nodes.where("border IS NOT NULL")
    merged = shared.groupBy("border").agg(
        F.min("shard").alias("owner"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    ids = shared.select("border", "shard", F.posexplode("ids").alias("part", "ids"))
    ids = ids.repartition("border").sortWithinPartitions("border", "shard", "part").select("border", "ids")
    merged = merged.join(ids.mapInArrow(_hash_in_order, "border binary, ends string"), "border", "left")
    merged = merged.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    measures = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    spine = stored(shared.select("shard", "node", "parent", "depth", "border").join(merged, "border"), "spine")
    every = nodes.where("border IS NULL").select("shard", "parent", "depth", "parent_conv_id", *measures)
    owned = spine.where(F.col("shard") == F.col("owner")).withColumn("parent_conv_id", F.lit(None).cast("long"))
    every = every.union(owned.select(every.columns))
    above = spine.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return every.join(above, ["shard", "parent"], "left").select(
        "conv_id",
        "depth",
        F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        *measures[1:],
    )
