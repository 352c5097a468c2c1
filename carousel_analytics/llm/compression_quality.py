"""Text quality judged by compression: a text looks like what it compresses well with.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.
Every text is compressed with both; the difference of the sizes, divided by their sum, says which
kind it resembles.  A logistic curve, fitted on labelled texts that neither dictionary has seen,
turns that difference into the probability of the good label.

Texts are compressed in blocks, each with the dictionary alone, so that the end of a long text
counts as much as its beginning.  Memory is bounded by one text and two dictionaries.

Training uses a bounded sample of the labels (``SAMPLE`` rows, by a hash of the id) and scoring
everything.  Null and empty texts compress alike with both dictionaries and get the score of an
undecided text.  Where the labels hold no good or no bad text, every score is the (smoothed) share of
good ones.  Rows are scored one by one: repeated rows and ids each give a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import table

SAMPLE = 20_000  # labelled texts at most, for the dictionaries and the curve together
BLOCK = 2_000  # bytes compressed at a time
BLOCKS = 3_000  # of each label at most, from which its dictionary is built
DICTIONARY = 100_000  # bytes
LEVEL = 3
LIKELY_GOOD = 0.3  # the least score of a text predicted to be good


@dataclass(frozen=True)
class QualityModel:
    good: bytes  # dictionaries; empty if a label has no texts
    bad: bytes
    slope: float
    offset: float


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[k : k + BLOCK] for k in range(0, len(data), BLOCK)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _with_differences(good: bytes, bad: bytes):
    """Adds the column ``difference``: above 0 where the good dictionary serves the text better."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_good, by_bad = _compressor(good), _compressor(bad)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                blocks = _blocks(text.as_py())
                a = sum(len(by_good.compress(b)) for b in blocks)
                b = sum(len(by_bad.compress(b)) for b in blocks)
                found.append((b - a) / max(1, a + b))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.float64())], [*kept.schema.names, "difference"])

    return add


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve for labels y (0 or 1), slightly held towards 0."""
    rows = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
        weights = weights + np.clip(step, -10, 10)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """The model of labelled texts: ``labels`` (doc_id, quality) says which of the documents are good (1)
    and bad (0)."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    # Ids of one sample, small by its limit; the texts themselves are not shuffled.
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(sample).withColumn("for_curve", F.xxhash64("doc_id", F.lit(1)) % 2 == 0)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").where("text != ''")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column("text"), batch.column("quality")):
                blocks = _blocks(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([quality.as_py()] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())], ["quality", "block"])

    pieces = texts.where("NOT for_curve").select("text", F.col("quality").cast("int")).mapInArrow(cut, "quality int, block binary")
    seen = {
        q: [r.block for r in pieces.where(F.col("quality") == q).distinct().orderBy(F.xxhash64("block")).limit(BLOCKS).collect()]
        for q in (0, 1)
    }
    if not seen[0] or not seen[1]:
        n = known.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good")).first()
        return QualityModel(b"", b"", 0.0, float(np.log((n.good + 1) / (n["all"] - n.good + 1))))
    size = min(sum(map(len, blocks)) for blocks in seen.values())  # neither dictionary may know more than the other
    good, bad = (_dictionary(_first_bytes(seen[q], size)) for q in (1, 0))
    measured = texts.where("for_curve").select("text", F.col("quality").cast("int"))
    points = measured.mapInArrow(_with_differences(good, bad), "quality int, difference double").toPandas()
    slope, offset = _fit_curve(points.difference.to_numpy(float), points.quality.to_numpy(float))
    return QualityModel(good, bad, max(0.0, slope), offset)


def _first_bytes(blocks: list[bytes], size: int) -> list[bytes]:
    ends = np.cumsum([len(b) for b in blocks])
    return blocks[: int(np.searchsorted(ends, size)) + 1]


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, difference, score, predicted) of each document, from its whole text alone."""
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    measured = texts.mapInArrow(_with_differences(model.good, model.bad), f"doc_id {key}, difference double")
    odds = F.col("difference") * model.slope + model.offset
    return measured.withColumn("score", 1 / (1 + F.exp(-odds))).withColumn("predicted", (F.col("score") >= LIKELY_GOOD).cast("int"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the ids whose labels are kept for judging the model."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs, table(spark, tables_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "difference")
