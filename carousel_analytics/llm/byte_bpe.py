"""Byte-level BPE encoding and decoding with one encoding of each distinct word.

Texts are first split into pre-tokens, which the merges never cross.  Few of them are different,
so the distinct ones are shuffled together and encoded once for the whole corpus.

Their ids are written into files by the hash of the word.  The texts themselves are never
shuffled: each task splits its own documents once more, looks up the distinct words of some of
them in the mapped files, and puts the ids in the words' places.  A frequent word is sent once by
each task, so no key grows with the number of its uses.

Decoding joins the ids to the table of token bytes and puts the bytes together.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.mapped_files import map_arrays, new_folder, write_arrays
from carousel_analytics.llm.storage import table

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE_BYTES = 16_000_000  # of text for each file of words, about
SLICE_CHARS = 1_000_000  # whose words a task looks up together
SEEN_WORDS = 500_000  # that a task remembers having sent

# \s means the Unicode property here as it does in the tokenizer.
_split = regex.compile(PRE_TOKEN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")).findall


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> tiktoken.Encoding:
    """An encoder that takes each string as one pre-token."""
    return tiktoken.Encoding("ranks", pat_str="(?s:.+)", mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.LargeBinaryArray:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def split_words(text: str) -> list[str]:
    """The pre-tokens of a text, in order."""
    return _split(text)


def word_encoder(ranks_path: str):
    """A function from one pre-token to its ids."""
    return _encoder(ranks_path).encode_ordinary


def _pieces(batches):
    """Lists of texts with a bounded number of characters; a longer text stands alone."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > SLICE_CHARS:
                yield batch, ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield batch, ids, texts


def _distinct_words(batches):
    seen: set[str] = set()
    for _, _, texts in _pieces(batches):
        new = set().union(*map(_split, texts)) - seen
        yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.string())], ["word"])
        seen = new if len(seen) > SEEN_WORDS else seen | new


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def word_table(docs: DataFrame, ranks_path: str) -> list[str]:
    """Files with the ids of each distinct pre-token of the texts, by the hash of the word.

    The words are dealt to the files by a second hash.  Each is encoded once.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "word-ids")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_files = max(1, size // FILE_BYTES)
    words = docs.select("doc_id", "text").mapInArrow(_distinct_words, "word string")
    words = words.repartition(n_files, F.crc32(F.col("word").cast("binary")) % n_files)

    def write(batches):
        encode_word, parts = word_encoder(ranks_path), {}
        for batch in batches:
            found = batch.column("word").to_pylist()
            for number, word in zip((zlib.crc32(w.encode()) % n_files for w in found), found):
                parts.setdefault(number, set()).add(word)
        for number, distinct in parts.items():
            distinct = list(distinct)
            hashes = _hashes(distinct)
            order = np.argsort(hashes)
            ids = [encode_word(distinct[k]) for k in order]
            ends = np.cumsum([0, *map(len, ids)])
            uri = f"{folder}/words-{number}-{uuid.uuid4().hex}"
            write_arrays(uri, {"hash": hashes[order], "end": ends, "ids": np.fromiter(chain.from_iterable(ids), "<u4", ends[-1])})
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([uri])], ["number", "uri"])

    written = {r.number: r.uri for r in words.mapInArrow(write, "number long, uri string").collect()}
    return [written.get(k, "") for k in range(n_files)]


@lru_cache(maxsize=None)
def _word_file(uri: str) -> dict[str, np.ndarray]:
    return map_arrays(uri)


def _gathered(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of an array, one after the other."""
    shift = begins - (np.cumsum(lengths) - lengths)
    return values[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


def _look_up(words: list[str], files: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all words in one array, and where those of each word begin and how many they are."""
    numbers = np.fromiter((zlib.crc32(w.encode()) % len(files) for w in words), np.int64, len(words))
    hashes, begins, lengths = _hashes(words), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    found, size = [np.zeros(0, "<u4")], 0
    for number in np.unique(numbers):
        known, own = _word_file(files[number]), np.flatnonzero(numbers == number)
        own = own[np.argsort(hashes[own])]
        at = np.searchsorted(known["hash"], hashes[own])
        first = known["end"][at]
        lengths[own] = known["end"][at + 1] - first
        found.append(_gathered(known["ids"], first, lengths[own]))
        begins[own] = size + np.cumsum(lengths[own]) - lengths[own]
        size += len(found[-1])
        known.release()
    return np.concatenate(found), begins, lengths


def _placed(texts: list[str], files: list[str]) -> pa.Array:
    """The ids of each text: those of its words, in the order of their places."""
    split = [_split(t) for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
    del split
    ids, begins, lengths = _look_up(words.dictionary.to_pylist(), files)
    places = words.indices.to_numpy()
    ends = np.append(0, np.cumsum(lengths[places]))[np.append(0, np.cumsum(n_words))]
    data = _gathered(ids, begins[places], lengths[places])
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends * 4), pa.py_buffer(data.astype("<u4"))])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of each document, ids as little-endian 32-bit numbers.

    A null or empty text has no ids.  Every row of the input gives one row, repeated or null ids
    included.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    files = word_table(texts, ranks_path)

    def place(batches):
        for batch, doc_ids, part in _pieces(batches):
            keys = pa.array([d.as_py() for d in doc_ids], batch.schema.field("doc_id").type)
            yield pa.RecordBatch.from_arrays([keys, _placed(part, files).cast(pa.binary())], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(place, f"doc_id {key}, ids binary")


def decoded(ids: bytes, ranks_path: str) -> bytes:
    """The bytes that the ids stand for."""
    found = _token_bytes(ranks_path).take(pa.array(np.frombuffer(ids, "<u4")))
    _, offsets, data = found.buffers()
    return bytes(memoryview(data or b"")[: np.frombuffer(offsets, np.int64)[len(found)]])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows with the column text: what their ids stand for, as bytes.

    The ids are joined to the table of token bytes, whose rows are numbered by id.
    """

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return pa.array([decoded(row.as_py(), ranks_path) for row in ids], pa.binary())

    return encoded.withColumn("text", to_bytes("ids"))


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_and_verify(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each document, and its ids on demand."""
    both = decode(encode(docs, ranks_path), ranks_path)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []),
    )


def run_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_and_verify(table(spark, tables_dir, "documents"), default_ranks())
