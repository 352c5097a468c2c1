"""Continuous loading of landed lines into the source tables.

Each micro-batch is written as a version of its own and committed like any other load
(``sources.ingest``).  A batch that is replayed after a failure finds its commit and is passed
over, or replaces what it had half written.  Progress lives in the streaming checkpoint, so a
restarted query resumes after the last committed batch.  A CSV file can span batches, so file
headers are kept in a small table of their own and joined to later batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carousel_analytics import schemas
from carousel_analytics.sources.ingest import load_log, write_source
from carousel_analytics.sources.landing import SourceSpec, classify, file_headers
from carousel_analytics.sources.versions import commit, commits

HEADERS = "file_name string, header array<string>"


def headers_path(root: str, env: str) -> str:
    return f"{root}/{env}/raw/_headers"


def _known_headers(spark: SparkSession, root: str, env: str) -> DataFrame:
    """The headers of all files seen so far; every batch writes its own before it reads them."""
    return spark.read.schema(HEADERS).parquet(headers_path(root, env)).dropDuplicates(["file_name"])


def load_batch(batch: DataFrame, specs: list[SourceSpec], root: str, env: str, version: str) -> None:
    """Load one batch of landed lines into the environment's tables, unless it is there already."""
    spark, log = batch.sparkSession, load_log(root, env)
    if any(c.version == version for c in commits(spark, log)):
        return
    batch = batch.select(schemas.LANDING_LINES.fieldNames()).checkpoint(eager=True)
    tables = []
    for spec in specs:
        headers = None
        if spec.file_format == "csv":
            new = file_headers(batch, spec)
            new.write.mode("append").parquet(headers_path(root, env))
            headers = _known_headers(spark, root, env)
        tables += write_source(batch, spec, root, env, version, headers)
    commit(spark, log, version, {t: [] for t in tables})


def start_landing_ingest(
    lines: DataFrame,
    specs: list[SourceSpec],
    root: str,
    env: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of landed lines; returns the running query."""
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    writer = (
        lines.writeStream.foreachBatch(lambda df, n: load_batch(df, specs, root, env, f"s{stream}-{n}"))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines stored as Parquet files under ``path``, read as a stream.

    New files are picked up oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def late_lines(batch: DataFrame, specs: list[SourceSpec], headers: DataFrame | None, allowance_days: int) -> DataFrame:
    """Good dated lines landing more than ``allowance_days`` after their event date."""
    out = None
    for spec in specs:
        part = classify(batch, spec, headers if spec.file_format == "csv" else None).where(
            F.col("verdict") == "good"
        ).select(
            "file_name", "line_no", "source",
            F.col(spec.partition_column).alias("day"),
            F.datediff(F.to_date("landed_at"), F.col(spec.partition_column)).cast("long").alias("lag_days"),
        )
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("day").isNotNull() & (F.col("lag_days") > allowance_days))


def start_late_line_report(
    lines: DataFrame,
    specs: list[SourceSpec],
    dest: str,
    headers_root: str,
    env: str,
    checkpoint: str,
    allowance_days: int = 2,
) -> StreamingQuery:
    """Store every landed line that arrives after its day closed under ``dest``.

    Each batch writes a folder of its own; a replayed batch replaces it, so the report holds
    each late line once.
    """

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(schemas.LANDING_LINES.fieldNames()).checkpoint(eager=True)
        for spec in specs:
            if spec.file_format == "csv":
                file_headers(batch, spec).write.mode("append").parquet(headers_path(headers_root, env))
        headers = _known_headers(spark, headers_root, env)
        rows = late_lines(batch, specs, headers, allowance_days)
        rows.write.mode("overwrite").parquet(f"{dest}/batch={number}")

    return (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_late_lines(spark: SparkSession, dest: str) -> DataFrame:
    """The late lines that ``start_late_line_report`` stored."""
    return spark.read.parquet(dest).drop("batch")
