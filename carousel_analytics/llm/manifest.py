"""A Merkle manifest of a dataset: one root hash that vouches for every row, and a short proof for each.

Every row is a leaf.  The leaves of a part (one source, say), in order, are hashed three at a time
until one hash is left; the hashes of the parts, in order, are hashed likewise into the root.

Only every fourth level is stored, from the leaves on.  A stored node then stands for an aligned
subtree of at most 81 stored nodes below it, which is all that is needed to compute the levels
between them again.  Proofs go from the root down: each subtree is rebuilt by itself, hands its
nodes' siblings to the subtrees below, and is discarded.  No task holds more than one subtree and
one path, however many rows a part has.

Hashes are lower-case hexadecimal SHA-256 of what they cover, put together as text.  Null values,
null parts and repeated rows are leaves like any other; rows that share their place in the order are
put in order of their hash.  An empty table has no root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carousel_analytics.functions.lines import computed_once
from carousel_analytics.llm.storage import stored

ARITY = 3
STEP = 4  # levels from one stored level to the next
SUBTREE = ARITY**STEP
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*values: str | Column) -> Column:
    """The hash of a row: each value as its length in bytes and its text, null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def _parents(nodes: Column) -> Column:
    """The level above an array of neighbouring nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), ""), 256))


def _first_levels(n: Column) -> Column:
    """The numbers 0 .. n-1, at most STEP of them; none for 0."""
    return F.slice(F.array(*[F.lit(k) for k in range(STEP)]), 1, n)


def _levels(nodes: Column, n: Column) -> Column:
    """The nodes and the n levels above them, as an array of arrays."""
    return F.aggregate(_first_levels(n), F.array(nodes), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))


def _siblings(levels: Column, place: Column, level: Column) -> Column:
    """The other nodes of the run that holds the ancestor, ``level`` levels up, of the node at a place."""
    at = F.floor(place / F.pow(F.lit(ARITY), level)).cast("int")
    nodes, inside = F.element_at(levels, level + 1), at % ARITY
    return F.struct(
        F.array_join(F.slice(nodes, at - inside + 1, inside), "").alias("left"),
        F.array_join(F.slice(nodes, at + 2, ARITY - 1 - inside), "").alias("right"),
    )


@dataclass(frozen=True)
class Forest:
    """Trees over rows, told apart by the column ``tree``.

    ``levels[k]`` stores level k * STEP of the trees that reach above it (the first one of all trees):
    tree, height (of the tree), at (place in the level), node.  ``tops`` has the last hash of each tree.
    """

    levels: list[DataFrame]
    tops: DataFrame  # tree, height, node


def build_forest(leaves: DataFrame, order: str) -> Forest:
    """The trees over ``leaves`` (tree, node, the column to order by, and any others).

    A tree's leaves are numbered by many tasks: rows are dealt by ranges of the order, and each range
    goes on where the one before it ends.
    """
    keys = ["tree", order, "node"]
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    ranged = stored(ranged, "leaves").withColumn("span", F.shiftright("place", 33))
    # One short row for each tree in each range.
    in_tree = Window.partitionBy("tree")
    starts = ranged.groupBy("tree", "span").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = starts.select(
        "tree",
        "span",
        (F.sum("n").over(in_tree.orderBy("span")) - F.col("n") - F.col("first")).alias("shift"),
        _height(F.sum("n").over(in_tree)).alias("height"),
    )
    numbered = ranged.join(starts, ["tree", "span"]).withColumn("at", F.col("place") + F.col("shift"))
    levels = [stored(numbered.drop("place", "span", "shift"), "level-0")]
    tallest = levels[0].agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    tops = None
    for done in range(0, max(tallest, 1), STEP):
        grown = _levels(F.col("nodes"), F.least(F.lit(STEP), F.col("height") - done))
        above = _subtrees(levels[-1]).select("tree", "height", F.col("block").alias("at"), F.element_at(F.element_at(grown, -1), 1).alias("node"))
        above = stored(above, f"level-{done + STEP}")
        finished = above.where(F.col("height") <= done + STEP).drop("at")
        tops = finished if tops is None else tops.union(finished)
        levels.append(above.where(F.col("height") > done + STEP))
    return Forest(levels[:-1], tops)


def _height(n: Column) -> Column:
    """How often n nodes are put into runs until one is left."""
    return F.size(F.filter(F.array(*[F.lit(ARITY**k) for k in range(39)]), lambda x: x < n))


def _subtrees(level: DataFrame, *carried: str) -> DataFrame:
    """The nodes of a stored level, 81 neighbours at a time, in order."""
    block = F.floor(F.col("at") / SUBTREE).alias("block")
    rows = level.groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(F.struct("at", "node", *carried))).alias("rows"))
    return rows.withColumn("nodes", F.transform("rows", lambda r: r["node"]))


def paths(forest: Forest, ends: DataFrame, *carried: str) -> DataFrame:
    """The path of every leaf: (tree, node, path, end, carried columns).

    A path lists the siblings on each level, from the leaf's own up.  ``ends`` (tree, path, end) says how
    the paths of each tree go on above its top, and names a value that all of them share.
    """
    last = F.greatest(F.ceil(F.col("height") / STEP) - 1, F.lit(0))  # the stored level below the tree's top
    ends = forest.tops.select("tree", last.alias("last")).join(ends, "tree")
    above = None
    for k in reversed(range(len(forest.levels))):
        columns = carried if k == 0 else ()
        known = ends.where(F.col("last") == k).select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("above"), "end")
        if above is not None:
            known = known.union(above.select("tree", F.col("at").alias("block"), "path", "end"))
        steps = F.least(F.lit(STEP), F.col("height") - k * STEP)
        blocks = computed_once(_subtrees(forest.levels[k], *columns), grown=_levels(F.col("nodes"), steps), steps=steps)
        rows = blocks.join(known, ["tree", "block"]).select("*", F.posexplode("rows").alias("place", "row"))
        own = F.transform(_first_levels(F.col("steps")), lambda n: _siblings(F.col("grown"), F.col("place"), n))
        above = rows.select("tree", "row.at", "row.node", F.concat(own, "above").alias("path"), "end", *[f"row.{c}" for c in columns])
    return above.drop("at")


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, node, lambda n, s: F.sha2(F.concat(s["left"], n, s["right"]), 256))


def path_hash(path: Column) -> Column:
    """One hash of all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def proofs(rows: DataFrame, part: str, order: str, *carried: str) -> DataFrame:
    """The proof of every row: (part, order, carried columns, leaf, path, subroot, root).

    ``rows`` has the column ``leaf`` (see ``leaf_hash``).  Parts are ordered by their bytes, null first.
    A row is what it was when the manifest was made if ``folded(leaf, path)`` gives the root.
    """
    # Null becomes the first name, before that of the empty part.
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    kept = {f"row_{c}": c for c in (part, order, *carried)}
    leaves = rows.select(name.alias("tree"), F.col("leaf").alias("node"), *[F.col(c).alias(k) for k, c in kept.items()])
    parts = build_forest(leaves, f"row_{order}")
    top = build_forest(parts.tops.select(F.lit("").alias("tree"), "node", F.col("tree").alias("part")), "part")
    root = top.tops.select("tree", F.array().cast(PATH).alias("path"), F.col("node").alias("end"))
    ends = paths(top, root, "part").select(
        F.col("part").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("end").alias("root")).alias("end")
    )
    found = paths(parts, ends, *kept)
    return found.select(*[F.col(k).alias(c) for k, c in kept.items()], F.col("node").alias("leaf"), "path", "end.subroot", "end.root")
