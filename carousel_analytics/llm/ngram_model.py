"""An n-gram language model held in a compact trie, trained and applied with Spark.

Level one is the vocabulary, level two holds pairs and level three triples of words.  The children
of a node are its successors.  Three arrays describe a level: where each parent's children begin,
a monotone sequence in Elias-Fano form; the successors; and their smoothed probabilities, quantised
to 16 bits.  A triple's last word is stored relative to its context: as its place among the
successors of the word before it, which needs fewer bits and leads straight to the shorter
context's probability.

Each level is counted in a pass over the documents, in which tasks look words up in the levels
already built.  Counts move as compact blocks, one for each segment of a level, and each segment is
written as one file into the shared folder.  Scoring tasks map those files into memory, so all
workers of a machine share one copy and only the pages in use take room.

Probabilities are interpolated with absolute discounting.  Words that were never seen share the
mass that the discount takes from the vocabulary.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.mapped_files import map_arrays, new_folder, write_arrays
from carousel_analytics.llm.storage import table

ORDER = 3
DISCOUNT = 0.75
SEGMENT_TOKENS = 2_000_000  # of the training texts for each segment, about
SLICE_WORDS = 300_000  # that a task works on at a time
STEP = 1 / 4000  # of the stored logarithms
END = xxhash.xxh3_64_intdigest(b"\n") >> 1  # stands for the end of a text; no word has white space


# --- monotone sequences -------------------------------------------------------------------------


def encode_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano form: low bits as they are, high bits as gaps between ones in a bit vector."""
    width = max(0, int(values[-1]) // len(values)).bit_length()
    width = min(width, 16)
    places = (values >> width) + np.arange(len(values))
    bits = np.zeros((int(places[-1]) // 64 + 3) * 64, np.uint8)
    bits[places] = 1
    kind = np.uint8 if width <= 8 else np.uint16
    return {
        "low": (values & ((1 << width) - 1)).astype(kind),
        "high": np.packbits(bits, bitorder="little").view(np.uint64),
        "sample": places[::64].astype(np.int64),
        "width": np.array([width]),
    }


def monotone_at(arrays: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at the given places: finds the one of each place in the bit vector."""
    at = np.asarray(arrays["sample"][index >> 6])
    left, word = index & 63, at >> 6
    bits = arrays["high"][word] & (np.uint64(0xFFFFFFFFFFFFFFFF) << (at & 63).astype(np.uint64))
    while True:
        ones = np.bitwise_count(bits).astype(np.int64)
        beyond = np.flatnonzero(left >= ones)
        if not len(beyond):
            break
        left[beyond] -= ones[beyond]
        word[beyond] += 1
        bits[beyond] = arrays["high"][word[beyond]]
    place = word << 6
    for half in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        over = left >= ones
        left -= ones * over
        place += half * over
        bits >>= (half * over).astype(np.uint64)
    return ((place - index) << int(arrays["width"][0])) | arrays["low"][index]


# --- the trie -----------------------------------------------------------------------------------


@dataclass
class Level:
    """The segments of one level: files by number, and the nodes before each segment."""

    files: dict[int, str]
    offsets: list[int]
    width: int  # parents of each segment; for the vocabulary, hashes
    n: int


@dataclass
class Model:
    """Levels from the vocabulary up, and the totals of the training texts."""

    tokens: int = 0
    discount: float = 0.5  # of each word's count
    unseen: float = 0.0  # log10 probability of any word that was never seen
    levels: list[Level] = field(default_factory=list)


@lru_cache(maxsize=None)
def _segment(uri: str) -> dict[str, np.ndarray]:
    return map_arrays(uri)


def _give_back(model: Model) -> None:
    """Let go of the pages that a slice has used; otherwise each worker comes to hold the whole trie."""
    for level in model.levels:
        for uri in level.files.values():
            _segment(uri).release()


def _by_segment(level: Level, sorted_parents: np.ndarray):
    """(number, arrays, slice) for each segment that the sorted parents touch."""
    if not len(sorted_parents):
        return
    kind = sorted_parents.dtype.type
    for k in range(int(sorted_parents[0]) // level.width, int(sorted_parents[-1]) // level.width + 1):
        if k in level.files:
            low = np.searchsorted(sorted_parents, kind(k * level.width), "left")
            high = np.searchsorted(sorted_parents, kind((k + 1) * level.width - 1), "right")
            if high > low:
                yield k, _segment(level.files[k]), slice(int(low), int(high))


def word_ids(level: Level, hashes: np.ndarray) -> np.ndarray:
    """The node of each hash, -1 for words that were never seen; hashes must be sorted."""
    ids = np.full(len(hashes), -1, np.int64)
    for k, arrays, part in _by_segment(level, hashes):
        known = arrays["successor"]
        at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
        ids[part] = np.where(known[at] == hashes[part], at + level.offsets[k], -1)
    return ids


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted values, and how often each stands there."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.diff(np.append(first, len(values)))


def children(level: Level, parents: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """The node of each successor of each parent, or -1; parents must be sorted.

    The search goes on inside the parent's own children only.
    """
    ids = np.full(len(parents), -1, np.int64)
    for k, arrays, part in _by_segment(level, parents):
        wanted = successors[part]
        own, times = _runs(parents[part] - k * level.width)
        low, stop = (np.repeat(monotone_at(arrays, own + i), times) for i in (0, 1))
        high, known = stop.copy(), arrays["successor"]
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) >> 1
            less = known[middle] < wanted[live]
            low[live] = np.where(less, middle + 1, low[live])
            high[live] = np.where(less, high[live], middle)
            live = live[low[live] < high[live]]
        found = np.flatnonzero(low < stop)
        found = found[known[low[found]] == wanted[found]]
        ids[part.start + found] = low[found] + level.offsets[k]
    return ids


def _begins(level: Level, parents: np.ndarray) -> np.ndarray:
    """The node of each parent's first child; parents must be sorted."""
    out = np.zeros(len(parents), np.int64)
    for k, arrays, part in _by_segment(level, parents):
        out[part] = monotone_at(arrays, parents[part] - k * level.width) + level.offsets[k]
    return out


def _of_parent(level: Level, name: str, parents: np.ndarray) -> np.ndarray:
    """A parent's own value in a level; parents must be sorted."""
    out = np.zeros(len(parents))
    for k, arrays, part in _by_segment(level, parents):
        out[part] = arrays[name][parents[part] - k * level.width]
    return out


def _of_node(level: Level, name: str, nodes: np.ndarray) -> np.ndarray:
    """A node's value; nodes in any order."""
    out = np.zeros(len(nodes))
    segment = np.searchsorted(level.offsets, nodes, "right") - 1
    for k in np.unique(segment):
        own = segment == k
        out[own] = _segment(level.files[int(k)])[name][nodes[own] - level.offsets[k]]
    return out


def _distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of some pairs of small numbers, in order, and the place of each pair among them."""
    pairs, places = np.unique((first << 32) | second, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, places


SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z


def _split_words(texts: list[str | None]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The number of words in each text, and all words in a row, in lower case and each spelling once."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    space = SPACE[data]
    turns = np.flatnonzero(np.diff(space, prepend=True))  # a word begins, ends, the next one begins, ...
    begins, ends = turns[::2], turns[1::2]
    offsets = np.append(0, np.cumsum(ends - begins))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LOWER[data[~space]])]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers)
    closed = np.searchsorted(ends, np.cumsum([len(p) + 1 for p in parts]) - 1, "right")
    return np.diff(closed, prepend=0), words.dictionary_encode()


def _hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """The 63-bit hash of each word."""
    _, offsets, data = words.buffers()
    ends, data = np.frombuffer(offsets, np.int64)[: len(words) + 1].tolist(), bytes(data or b"")
    hashes = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(ends, ends[1:]))
    return np.fromiter(hashes, np.uint64, len(words)) >> np.uint64(1)


class Tokens:
    """The words of some texts in a row, each text closed by an end, with their nodes in the trie.

    Few words, pairs and triples of a slice are different, so each different one is looked up once.
    Words are numbered in the order of their hashes, which is that of their nodes; pairs and triples are
    numbered likewise.  These numbers belong to the slice and stay small, however large the trie is.
    """

    def __init__(self, model: Model, texts: list[str | None]):
        n_words, coded = _split_words(texts)
        self.lengths = n_words + 1
        ends = np.cumsum(self.lengths) - 1
        self.starts = ends - self.lengths + 1
        hashes = np.append(_hashes(coded.dictionary), np.uint64(END))
        order = np.argsort(hashes)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        is_word = np.ones(len(ends) + len(coded), bool)
        is_word[ends] = False
        self.hashes = hashes[order]
        self.words = np.full(len(is_word), number[-1])
        self.words[is_word] = number[coded.indices.to_numpy()]
        if model.levels:
            self.word_nodes = word_ids(model.levels[0], self.hashes)
            known = self.word_nodes[self.words] >= 0
            self.paired = np.flatnonzero(known[1:] & known[:-1] & is_word[:-1]) + 1
            self.before, self.after, self.pairs = _distinct(self.words[self.paired - 1], self.words[self.paired])
        if len(model.levels) > 1:
            self.pair_nodes = children(model.levels[1], self.word_nodes[self.before], self.word_nodes[self.after])
            pair = np.full(len(is_word), -1)
            pair[self.paired] = np.where(self.pair_nodes[self.pairs] >= 0, self.pairs, -1)
            self.tripled = np.flatnonzero((pair[1:] >= 0) & (pair[:-1] >= 0)) + 1
            self.first, last, self.triples = _distinct(pair[self.tripled - 1], pair[self.tripled])
            #: The last word's place among the successors of the word before it.
            begins = _begins(model.levels[1], self.word_nodes[self.before])
            self.relative = self.pair_nodes[last] - begins[last]


def _slices(batches):
    """Documents in groups of a bounded number of words, long texts alone."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "") // 6
            if size > SLICE_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _count(model: Model, width: int):
    """Counts of the next level's nodes in each slice, as one block for each segment."""

    def count(batches):
        for _, texts in _slices(batches):
            t = Tokens(model, texts)
            if not model.levels:
                keys, second, seen = t.hashes, np.zeros(len(t.hashes), np.int64), t.words
            elif len(model.levels) == 1:
                keys, second, seen = t.word_nodes[t.before], t.word_nodes[t.after], t.pairs
            else:
                keys, second, seen = t.pair_nodes[t.first], t.relative, t.triples
            keys, n = keys.astype(np.uint64), np.bincount(seen, minlength=len(keys))
            segment = keys // np.uint64(width)
            cuts = np.append(np.flatnonzero(np.diff(segment, prepend=segment[:1] + np.uint64(1))), len(keys))
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                gaps = np.diff(keys[a:b], prepend=np.uint64(0))
                rows.append((int(segment[a]), _thin(gaps) if model.levels else gaps.tobytes(), _planes(second[a:b]), _planes(n[a:b])))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            _give_back(model)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types)], ["segment", "gaps", "second", "n"])

    return count


def _thin(gaps: np.ndarray) -> bytes:
    """Gaps in 32 bits each; the first, which can be larger, stands before them in full."""
    return gaps[:1].tobytes() + _planes(gaps[1:])


def _thick(data: bytes) -> np.ndarray:
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], np.uint64), _numbers(data[8:])]), dtype=np.uint64)


def _planes(numbers: np.ndarray) -> bytes:
    """Whole numbers, all lowest bytes first: the others are mostly zero and compress well.

    The first byte says how many bytes each number has."""
    size = 4 if not len(numbers) or int(numbers.max()) < 1 << 32 else 8
    return bytes([size]) + numbers.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    size = data[0]
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, offset=1).reshape(size, -1).T).view(f"<u{size}").ravel()


def _summed(rows: pd.DataFrame, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of a segment added up: sorted parents, successors and counts."""
    read = (lambda x: np.cumsum(np.frombuffer(x, np.uint64), dtype=np.uint64)) if words else _thick
    keys = np.concatenate([read(x) for x in rows["gaps"]])
    second = np.concatenate([_numbers(x) for x in rows["second"]])
    n = np.concatenate([_numbers(x) for x in rows["n"]])
    # A segment has few parents, so that a parent's place in it and any successor fit in one number.
    low, bits = keys.min(), np.uint64(int(second.max()).bit_length())
    if int(keys.max() - low).bit_length() + int(bits) > 64:
        raise OverflowError("a segment of the trie is too large")
    whole = keys if words else ((keys - low) << bits) | second.astype(np.uint64)
    order = np.argsort(whole, kind="stable")
    whole, n = whole[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
    whole, n = whole[first], np.add.reduceat(n, first)
    if words:
        return whole, whole, n
    return ((whole >> bits) + low).astype(np.int64), (whole & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), n


def _quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-logs / STEP), 0, 65535).astype(np.uint16)


def _write_segment(model: Model, width: int, folder: str):
    """Writes one segment of the next level and reports its file and totals."""

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["segment"].iloc[0])
        parent, successor, n = _summed(rows, not model.levels)
        arrays = {"successor": successor.astype(np.min_scalar_type(int(successor.max())) if model.levels else np.uint64)}
        if len(model.levels) < ORDER - 1:  # the last level is no context of another
            arrays["count"] = n.astype(np.min_scalar_type(int(n.max())))
        if model.levels:
            parents = min(width, model.levels[-1].n - number * width)
            own = parent - number * width
            begins = np.searchsorted(own, np.arange(parents + 1))
            distinct, sizes = np.unique(parent, return_counts=True)
            total = np.repeat(_of_node(model.levels[-1], "count", distinct), sizes)
            seen = (n - DISCOUNT) / total
            left = np.maximum(1 - np.bincount(own, seen, parents), 1e-6)
            if len(model.levels) == 1:
                shorter = 10 ** _word_logs(model, successor)
            else:
                # A pair's last word leads to the successors that the last places refer to.
                last = _of_node(model.levels[1], "successor", distinct).astype(np.int64)
                words, back = np.unique(last, return_inverse=True)
                first = np.repeat(_begins(model.levels[1], words)[back], sizes)
                shorter = 10 ** (-STEP * _of_node(model.levels[1], "log", first + successor))
            arrays |= encode_monotone(begins)
            arrays["left"] = _quantised(np.log10(left))
            arrays["log"] = _quantised(np.log10(seen + left[own] * shorter))
        uri = f"{folder}/level{len(model.levels) + 1}-{number}-{uuid.uuid4().hex}"
        write_arrays(uri, arrays)
        found = (number, uri, len(n), int(n.sum()), int((n == 1).sum()), int((n == 2).sum()))
        return pd.DataFrame([found], columns=["segment", "uri", "nodes", "tokens", "once", "twice"])

    return write


def _word_logs(model: Model, words: np.ndarray) -> np.ndarray:
    """log10 probability of each word by itself; -1 stands for all words that were never seen."""
    logs = np.full(len(words), model.unseen)
    known = words >= 0
    distinct, back = np.unique(words[known], return_inverse=True)
    logs[known] = np.log10((_of_node(model.levels[0], "count", distinct) - model.discount) / model.tokens)[back]
    return logs


def train(docs: DataFrame) -> Model:
    """The model of all texts; docs has doc_id and text.  Null texts count as empty."""
    folder = new_folder(docs.sparkSession, "ngram-model")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_segments = max(1, size // (6 * SEGMENT_TOKENS))
    model = Model()
    for k in range(ORDER):
        span = model.levels[-1].n if k else 1 << 63
        width = -(-span // n_segments) if span else 1
        counts = docs.mapInArrow(_count(model, width), "segment long, gaps binary, second binary, n binary")
        written = counts.groupBy("segment").applyInPandas(
            _write_segment(model, width, folder), "segment long, uri string, nodes long, tokens long, once long, twice long"
        )
        rows = {r.segment: r for r in written.collect()}  # one short row for each segment
        offsets = np.cumsum([0] + [rows[i].nodes if i in rows else 0 for i in range(n_segments)]).tolist()
        if not k:
            model.tokens = sum(r.tokens for r in rows.values())
            once, twice = (sum(r[x] for r in rows.values()) for x in ("once", "twice"))
            model.discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
            model.unseen = float(np.log10(model.discount * max(1, offsets[-1]) / max(1, model.tokens)))
        model.levels.append(Level({i: r.uri for i, r in rows.items()}, offsets[:-1], width, offsets[-1]))
        if not offsets[-1]:
            break
    return model


def score_texts(model: Model, texts: list[str | None]) -> pd.DataFrame:
    """(n_tokens, n_known, base_score, score) of each text, scores in log10."""
    t = Tokens(model, texts)
    known = t.word_nodes >= 0
    counts = np.zeros(len(known))
    counts[known] = _of_node(model.levels[0], "count", t.word_nodes[known])
    base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.levels[0].n + 1)))[t.words]
    logs = _word_logs(model, t.word_nodes)[t.words]
    if len(model.levels) > 1:
        # A context that was seen passes on the mass it has left, unless it knows the word.
        left = np.zeros(len(known))
        left[known] = -STEP * _of_parent(model.levels[1], "left", t.word_nodes[known])
        inside = np.ones(len(logs), bool)
        inside[t.starts] = False
        after = np.flatnonzero(inside)
        logs[after] += left[t.words[after - 1]]
        seen = t.pair_nodes >= 0
        pair_logs = np.zeros(len(seen))
        pair_logs[seen] = -STEP * _of_node(model.levels[1], "log", t.pair_nodes[seen])
        found = seen[t.pairs]
        logs[t.paired[found]] = pair_logs[t.pairs[found]]
        if len(model.levels) > 2:
            left = np.zeros(len(seen))
            left[seen] = -STEP * _of_parent(model.levels[2], "left", t.pair_nodes[seen])
            passed = np.zeros(len(logs) + 1)
            passed[t.paired + 1] = left[t.pairs]
            logs[after] += passed[after]
            nodes = children(model.levels[2], t.pair_nodes[t.first], t.relative)
            seen = nodes >= 0
            triple_logs = np.zeros(len(seen))
            triple_logs[seen] = -STEP * _of_node(model.levels[2], "log", nodes[seen])
            found = seen[t.triples]
            logs[t.tripled[found]] = triple_logs[t.triples[found]]
    total = lambda x: np.add.reduceat(x, t.starts)
    return pd.DataFrame({"n_tokens": t.lengths, "n_known": total(known[t.words].astype(np.int64)), "base_score": total(base), "score": total(logs)})


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each document."""

    def apply(batches):
        for ids, texts in _slices(batches):
            rows = score_texts(model, texts)
            _give_back(model)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *[pa.array(rows[c]) for c in rows]], ["doc_id", *rows])

    return docs.mapInArrow(apply, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of four fifths of them."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
