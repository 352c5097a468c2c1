"""Documents and tokens of flat token files, counted by a scan for end-of-document ids.

A token file is a row of unsigned 16-bit ids.  Each document is followed by the end id, and nothing
else says where it begins.  The files are read in blocks of a fixed size.  Each block is searched
at once for the end id, and reports the documents that end in it.  A document can begin blocks
earlier: a running maximum over the blocks' last ends, and a running sum of their numbers of ends,
give every block the place and the number at which its first document begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.byte_bpe import default_ranks, split_words, word_encoder
from carousel_analytics.llm.storage import new_path, stored, table

END = 50256  # free in the vocabulary
BLOCK_TOKENS = 1 << 22
KEPT_WORDS = 200_000  # whose ids a task remembers


def write_token_files(docs: DataFrame, folder: str, ranks_path: str) -> None:
    """The texts' ids, each text followed by the end id; one file for each part of the table.

    Null texts count as empty.  Spark writes the files, so a lost task leaves no part behind.
    """

    def encode(batches):
        encode_word, known = word_encoder(ranks_path), {}
        for batch in batches:
            out = []
            for text in batch.column("text"):
                ids = []
                for word in split_words(text.as_py() or ""):
                    if word not in known:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        known[word] = np.array(encode_word(word), "<u2").tobytes()
                    ids.append(known[word])
                out.append(b"".join(ids))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["ids"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(encode, "ids binary")
    # The text writer puts its separator, here the two bytes of the end id, behind each row's bytes.
    end = END.to_bytes(2, "little").decode("latin-1")
    rows.select(F.col("ids").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def blocks(spark: SparkSession, folder: str) -> DataFrame:
    """(file, block, first, n) of each block of the files; only their sizes are read."""
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), (F.col("length") / 2).cast("long").alias("size"))
    last = F.greatest(F.ceil(F.col("size") / BLOCK_TOKENS) - 1, F.lit(0))
    cut = files.filter("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    first = F.col("block") * BLOCK_TOKENS
    return cut.select("file", "block", first.alias("first"), F.least(F.lit(BLOCK_TOKENS), F.col("size") - first).alias("n"))


def _ends(batches):
    """The places of the end ids in each block."""
    for batch in batches:
        for row in batch.to_pylist():
            files, path = fs.FileSystem.from_uri(row["file"])
            with files.open_input_file(path) as source:
                ids = np.frombuffer(source.read_at(row["n"] * 2, row["first"] * 2), "<u2")
            ends = np.flatnonzero(ids == END) + row["first"]
            found = pa.array([ends], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]]), pa.array([row["block"]]), found], ["file", "block", "ends"]
            )


def count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(file, document, first_token, n_tokens) of each document; the end id is not counted.

    Documents are numbered from 0 in each file.  Tokens after a file's last end belong to none.
    """
    todo = blocks(spark, folder).repartition(spark.sparkContext.defaultParallelism * 4, "file", "block")
    scanned = stored(todo.mapInArrow(_ends, "file string, block long, ends array<long>"), "document-ends")
    before = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carried = scanned.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file",
        "block",
        F.coalesce(F.expr(f"sum(n) {before}"), F.lit(0)).alias("number"),
        F.coalesce(F.expr(f"max(last) {before}") + 1, F.lit(0)).alias("start"),
    )
    begins = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    documents = F.zip_with("ends", begins, lambda e, b: F.struct(b.alias("first_token"), (e - b).alias("n_tokens")))
    return (
        scanned.join(carried, ["file", "block"])
        .select("file", "number", F.posexplode(F.filter(documents, lambda d: d["n_tokens"].isNotNull())).alias("k", "d"))
        .select("file", (F.col("number") + F.col("k")).alias("document"), "d.first_token", "d.n_tokens")
    )


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, then count the documents and tokens in the files."""
    folder = new_path(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, default_ranks())
    counted = count_documents(spark, folder)
    return counted.withColumn("file", F.regexp_extract("file", "([^/]+)$", 1))
