"""Near duplicates by SetSketch registers, confirmed on the full shingle sets.

A document's set holds its distinct runs of five words.  Two documents are linked if their sets
share at least 75 of every 100 shingles that either has.

1. Each document gets a sketch: for each register the least of as many random exponential
   variables as the set has shingles, stored as its rounded logarithm.  Sketches of parts merge by
   the larger value, and equal registers are the likelier the more alike two sets are.
2. Documents with equal sets become one class, which the smallest id stands for.
3. Registers are banded.  Classes that agree in a whole band are candidates.  A band's bucket
   links each of its classes to the least one only, so a large bucket makes no pairs.
4. Candidates that hang together form a cluster.  Inside it, the number of registers in which two
   sketches agree, lie above or below gives the likelihood of their similarity; pairs for which
   the threshold is not too unlikely are compared on the full sets.  Large clusters are divided
   into blocks, and each two blocks meet in one task.
5. The components of the confirmed links are the groups of near duplicates.

With 40 bands of 5 registers, a pair at exactly the threshold shares no band with a probability
of about 2 in 100,000, and a closer pair less often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.components import connected_components
from carousel_analytics.llm.storage import stored, table

SHINGLE_WORDS = 5
SHARED, OF = 75, 100
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001  # of the exponentially spaced register values
BLOCK = 400  # classes of a cluster that one task compares at a time
#: Log likelihood by which the threshold may fall short of the best fit before a pair is passed over.
SLACK = 14.0

_RANDOM = np.random.default_rng(20_240_501)
_FACTORS = (_RANDOM.integers(1, 1 << 32, REGISTERS, dtype=np.uint64) | 1).astype(np.uint32)[:, None]
_SHIFTS = _RANDOM.integers(0, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    Words are separated by ASCII white space, and A-Z equals a-z.  A text with one to four words
    has one shingle, a text without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs + hashes[k : len(words) - size + 1 + k])
    return np.unique(runs)


def sketch(items: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty, as unsigned 16-bit numbers."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 2048):  # blocks that stay in the processor's cache
        np.minimum(least, (short[at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    waits = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)) + 8000, 0, 65535).astype(np.uint16)


def _sketched(batches):
    for batch in batches:
        texts, out = batch.column("text"), []
        for text in texts:
            items = shingles(text.as_py())
            if len(items):
                registers = sketch(items)
                bands = [xxhash.xxh3_64_intdigest(b.tobytes(), k) - (1 << 63) for k, b in enumerate(registers.reshape(BANDS, -1))]
                out.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), registers.tobytes(), bands))
            else:
                out.append((0, None, None, None))
        columns = list(zip(*out)) or [()] * 4
        types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
            ["doc_id", "n_shingles", "content", "registers", "bands"],
        )


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, registers, bands) of each document; content names its set."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketched, "doc_id long, n_shingles long, content binary, registers binary, bands array<long>"
    )


def may_be_linked(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Whether each other sketch is likely enough to be similar to this one.

    For a similarity s of sets that hold shares u and v of the summed sizes, a register is larger
    on the one side with probability u - v s, on the other side with v - u s, else equal.  The
    likelihood of the threshold is set against that of the best fit.
    """
    above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = REGISTERS - above - below
    s, u = SHARED / OF, size / (size + sizes)
    chances = np.stack([u - (1 - u) * s, (1 - u) - u * s])
    possible = (chances > -1e-9).all(axis=0)
    chances = np.clip(np.vstack([chances, 1 - chances.sum(axis=0)]), 1e-4, 1)
    counts = np.stack([above, below, equal])
    with np.errstate(divide="ignore", invalid="ignore"):
        short = np.where(counts > 0, counts * np.log(counts / REGISTERS / chances), 0).sum(axis=0)
    return possible & ((equal >= s * REGISTERS) | (short < SLACK))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full sets reach the threshold."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return OF * shared >= SHARED * (len(a) + len(b) - shared)


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between the classes of two blocks, without those that others imply."""
    n, first, second = len(rows), rows["first"].iloc[0], rows["second"].iloc[0]
    sets = [shingles(t) for t in rows["text"]]
    registers = np.stack([np.frombuffer(r, np.uint16) for r in rows["registers"]])
    sizes, block, ids = np.array([len(s) for s in sets]), rows["block"].to_numpy(), rows["doc_id"].to_numpy()
    group, links = np.arange(n), []
    for i in range(n):
        others = np.arange(i + 1, n)
        if first != second:  # pairs within a block are met where it meets itself
            others = others[block[others] != block[i]]
        others = others[group[others] != group[i]]
        if len(others):
            others = others[may_be_linked(registers[i], registers[others], sizes[i], sizes[others])]
        for j in others:
            if group[i] != group[j] and linked(sets[i], sets[j]):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    The component is the smallest id that links reach.  A document without words, or a null text,
    has no shingles and is alone.  Rows without an id take no part in any link.
    """
    known = stored(sketches(docs), "sketches")
    classes = (
        known.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("class_id"))
    )
    members = known.join(classes, "content", "left").select("doc_id", "n_shingles", "class_id")
    banded = known.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    banded = banded.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    candidates = banded.join(buckets, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    clusters = stored(connected_components(candidates), "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    placed = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    met = placed.select(
        "component",
        F.col("node").alias("doc_id"),
        "block",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    ).select("component", "doc_id", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    met = met.join(known.select("doc_id", "registers"), "doc_id").join(texts, "doc_id")
    links = met.groupBy("component", "first", "second").applyInPandas(_block_links, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("class_id"), "component")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without all but the first of each group of near duplicates."""
    dropped = near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(table(spark, tables_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
