"""Reading landed source files from storage (CSV and JSON lines) with the same rules as
the landed-lines table.

Large files are read in splits, by as many tasks.  A line's number is its place in its split plus
the lines of the splits before it, so every line keeps its file name and 1-based line number for
the quarantine.  The file's modification time stands for its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.sources.landing import SourceSpec, classify, good_rows


def landed_lines_from_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Landed lines (``file_name, line_no, source, landed_at, body``) of the files at ``path`` (a
    file, a folder with files at any depth, or a glob).

    A line ends at a newline and nowhere else; a final newline does not start an extra line.
    """
    split = ["file_name", "split"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
        F.monotonically_increasing_id().alias("place"),
    )
    # One short row for each split; a file has few of them.
    splits = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (
        lines.join(splits, split)
        .withColumns({"line_no": F.col("place") + F.col("shift"), "source": F.lit(source)})
        .select(schemas.LANDING_LINES.fieldNames())
    )


def read_ndjson(spark: SparkSession, path: str, source: str = "prints") -> DataFrame:
    """Typed rows of the good lines of JSON-lines files (prints or taps layout)."""
    spec = SourceSpec(source, "ndjson", "day", 0, None, source)
    return good_rows(classify(landed_lines_from_files(spark, path, source), spec), spec)


def read_csv(spark: SparkSession, path: str, source: str = "pays", delimiter: str = ",") -> DataFrame:
    """Typed rows of the good lines of CSV files with one header line (pays layout),
    columns bound by each file's header names."""
    spec = SourceSpec(source, "csv", "pay_date", 1, delimiter, source)
    return good_rows(classify(landed_lines_from_files(spark, path, source), spec), spec)


def landed_lines_from_sources(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Landed lines of several sources, ``{source: path}``."""
    out = None
    for source, path in paths.items():
        part = landed_lines_from_files(spark, path, source)
        out = part if out is None else out.unionByName(part)
    return out
