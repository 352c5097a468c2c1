"""Benchmark passages in training documents, copied word for word or slightly edited.

An edit destroys at most q of the character q-grams that cross it.  So a passage of m characters
with at most k edits shares at least m - q + 1 - k q of its q-grams with the document, and at
nearly the same distance from each other: in a band of k diagonals.  Counting shared q-grams in
bands that overlap by half finds every such region, and all others are passed over.  The regions
that reach the bound are confirmed by an alignment that stays within the band.

Only letters and digits count, in lower case, so layout, punctuation and case make no difference.
Short passages may have fewer edits, so that at least one shared q-gram is left to find them by;
those of fewer than two q-grams' length must stand word for word.  Passages shorter than a q-gram
cannot be searched for and are named in the log.

The benchmark is sent to every task.  It is cut into parts of a fixed size, each of which is
searched for in its own pass, so what a task holds does not grow with the benchmark.
"""

from __future__ import annotations

import logging
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import table

Q = 8
EDITS = 0.1  # of a passage's characters
SHORT_CHARS = 50  # letters and digits; shorter passages are searched for by themselves, as few shared q-grams are asked for
PART_CHARS = 2_000_000  # of the benchmark in one pass
SHIFT = np.uint32(10)  # leaves the bits of a hash that the table of known q-grams has slots for

_ODD = np.uint32(0x9E3779B1)
_LOG = logging.getLogger(__name__)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of each letter and digit of the basic plane, 0 for all other characters."""
    codes = np.zeros(1 << 16, np.uint16)
    for code in range(1 << 16):
        if unicodedata.category(chr(code))[0] in "LN":
            lower = chr(code).lower()
            codes[code] = ord(lower) if len(lower) == 1 and ord(lower) < 1 << 16 else code
    return codes


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a text's letters and digits, and their places in the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[np.minimum(points, 0xFFFF)]
    if len(points) and points.max() > 0xFFFF:
        codes = np.where(points > 0xFFFF, (points & 0xFFFF).astype(np.uint16) | 1, codes)
    places = np.flatnonzero(codes)
    return codes[places], places


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each place."""
    h = codes.astype(np.uint32)
    width, factor = 1, 0x01000193
    while width < Q:
        h = h[:-width] * np.uint32(factor) + h[width:]
        width, factor = width * 2, factor * factor % (1 << 32)
    return h * _ODD


@dataclass
class Part:
    """The q-grams of some passages, in order, with the passage and the place of each."""

    ids: list[int]
    codes: list[np.ndarray]
    hashes: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray  # shared q-grams that each passage asks for
    longest: int


def _budget(length: int) -> int:
    """The edits that a passage may have and still share a q-gram with the text."""
    return min(int(EDITS * length), (length - Q) // Q)


def _bound(length: int) -> int:
    return length - Q + 1 - Q * _budget(length)


def index(passages: list[tuple[int, str]]) -> list[Part]:
    """The searchable parts: one of the long and one of the short passages, where there are any."""
    read = [(i, letters(t or "")[0]) for i, t in passages]
    unfit = [i for i, c in read if len(c) < Q]
    if unfit:
        _LOG.warning("%d benchmark items have fewer than %d letters and digits and are not searched for: %s", len(unfit), Q, unfit)
    long = [(i, c) for i, c in read if len(c) >= SHORT_CHARS]
    short = [(i, c) for i, c in read if Q <= len(c) < SHORT_CHARS]
    return [_part(kept) for kept in (long, short) if kept]


def _part(kept: list[tuple[int, np.ndarray]]) -> Part:
    ids, codes = [i for i, _ in kept], [c for _, c in kept]
    hashes = [grams(c) for c in codes]
    passage = np.repeat(np.arange(len(codes)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes])
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    slots = np.zeros(1 << (32 - int(SHIFT)), bool)
    slots[every >> SHIFT] = True
    lengths = [len(c) for c in codes]
    return Part(ids, codes, every[order], passage[order], place[order], slots, np.array([_bound(n) for n in lengths]), max(lengths))


def edits_within(passage: np.ndarray, region: np.ndarray, most: int) -> int | None:
    """The fewest edits that turn the passage into a stretch of the region, None if over most.

    Rows of the alignment are computed whole; gaps along a row are closed by a running minimum.
    """
    along = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for code in passage:
        new = np.empty_like(row)
        new[0] = row[0] + 1
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (region != code))
        row = np.minimum.accumulate(new - along) + along
        if row.min() > most:
            return None
    return int(row.min())


def search(parts: list[Part], text: str) -> list[tuple[int, int, int, int]]:
    """(passage id, start, end, edits) of each passage that the text holds, at its best place."""
    codes, places = letters(text)
    if len(codes) < Q:
        return []
    hashes = grams(codes)
    return [hit for part in parts for hit in _search_part(part, codes, places, hashes)]


def _search_part(part: Part, codes: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int, int, int]]:
    at = np.flatnonzero(part.slots[hashes >> SHIFT])
    # A hit counts only among as many others as the easiest passage asks for, within its reach.
    least, reach = int(part.bounds.min()), int(part.longest * (1 + EDITS)) + 1
    if len(at) < least:
        return []
    dense = np.concatenate([np.zeros(1, np.int64), np.cumsum(at[least - 1 :] - at[: len(at) - least + 1] < reach)])
    rank = np.arange(len(at))
    at = at[dense[np.minimum(rank + 1, len(dense) - 1)] > dense[np.maximum(rank - least + 1, 0)]]
    if not len(at):
        return []
    first = np.searchsorted(part.hashes, hashes[at], "left")
    n = np.searchsorted(part.hashes, hashes[at], "right") - first
    at, entry = np.repeat(at, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    passage, diagonal = part.passage[entry], at - part.place[entry]
    found: dict[int, tuple[int, int, int, int]] = {}
    for p in np.flatnonzero(np.bincount(passage, minlength=len(part.ids)) >= part.bounds):
        own, length = passage == p, len(part.codes[p])
        most = _budget(length)
        lines, where, grams_ = diagonal[own], at[own], part.place[entry[own]]
        width = 2 * most + 1
        for shift in (0, most):  # two rows of bands, each half a band from the other
            band = (lines + shift) // width
            bands, shared = np.unique(band, return_counts=True)
            for b in bands[shared >= part.bounds[p]]:
                inside = band == b
                if len(np.unique(grams_[inside])) < part.bounds[p]:
                    continue
                start = max(0, int(lines[inside].min()) - most)
                region = codes[start : int(lines[inside].max()) + length + most + 1]
                edits = edits_within(part.codes[p], region, most)
                if edits is not None and (p not in found or edits < found[p][3]):
                    begin, end = int(places[where[inside].min()]), int(places[min(where[inside].max() + Q, len(places)) - 1]) + 1
                    found[p] = (part.ids[p], begin, end, edits)
    return list(found.values())


def benchmark_parts(benchmark: DataFrame):
    """The passages, read part by part; each part has a bounded number of characters."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text IS NOT NULL").toLocalIterator():
        part.append((row.item_id, row.text))
        size += len(row.text)
        if size >= PART_CHARS:
            yield part
            part, size = [], 0
    yield part


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of each benchmark passage that a document holds.

    Start and end are characters of the text, edits those between the passage and the text.
    Documents without a passage, and null or empty texts, give no row.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, start long, end long, edits long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text IS NOT NULL")
    names = [field.split(" ")[0] for field in schema.split(", ")]
    found = spark.createDataFrame([], schema)
    for passages in benchmark_parts(benchmark):
        parts = index(passages)
        if not parts:
            continue
        sent = spark.sparkContext.broadcast(parts)

        def scan(batches, sent=sent):
            for batch in batches:
                rows = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for hit in search(sent.value, text.as_py())
                ]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        found = found.union(texts.mapInArrow(scan, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; rows without an id stay."""
    hit = find_passages(docs, benchmark).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
