"""Table locations and day-partitioned reads and writes.

Every environment owns its own tree under a storage root::

    {root}/{env}/raw/{table}          source tables, partitioned by their date column
    {root}/{env}/quarantine/{source}  lines set aside by a load, with the reason
    {root}/{env}/product/{table}      feature tables

so writers and readers share one path rule and environments never see each other's rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carousel_analytics import schemas
from carousel_analytics.functions.dates import in_range
from carousel_analytics.sources.versions import COPIES, StoredTable, commit, new_version, version_path

WAREHOUSE_CONF = "carousel.warehouse.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables under.

    Uses ``carousel.warehouse.dir`` when the session sets it, else a folder inside the
    cluster's checkpoint directory (``spark.checkpoint.dir``), which is shared by all
    executors.  A machine-local default would lose data when executors move.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"no shared storage configured: set {WAREHOUSE_CONF} or spark.checkpoint.dir"
        )
    return checkpoint.rstrip("/") + "/carousel-warehouse"


def resumable_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The default folder of a job that goes on where its last run ended.

    Its state belongs to one set of inputs, so each input folder has its own.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/{tag}"


def raw_table_path(root: str, env: str, table: str) -> str:
    return f"{root}/{_env(env)}/raw/{table}"


def quarantine_path(root: str, env: str, source: str) -> str:
    return f"{root}/{_env(env)}/quarantine/{source}"


def product_table_path(root: str, env: str, table: str) -> str:
    return f"{root}/{_env(env)}/product/{table}"


def _env(env: str) -> str:
    if not env or "/" in env or env.startswith("."):
        raise ValueError(f"bad environment name {env!r}")
    return env


def read_source_file(spark: SparkSession, path: str, source: str) -> DataFrame:
    """A source table stored as Parquet, read with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[source]).parquet(path)


def read_sources(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Source tables stored as ``{tables_dir}/{name}.parquet``."""
    return [read_source_file(spark, f"{tables_dir}/{n}.parquet", n) for n in names]


def write_day_partitioned(df: DataFrame, dest: str, date_col: str, gather: bool = True) -> None:
    """Store ``df`` partitioned by ``date_col``; NULL dates go to the default partition.

    The rows are rebalanced on the date column first: adaptive execution then splits a hot
    day over several tasks and packs thin days together, so one file set is written per day
    without a single task holding a skewed day.  With ``gather=False`` every task writes its own rows
    instead, a file for each of their dates: right for rows that are spread evenly and have few dates.
    """
    (
        (df.hint("rebalance", date_col) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(date_col)
        .parquet(dest)
    )


def store_table(
    rows: DataFrame,
    table: StoredTable,
    parts: Sequence[dt.date | None] | None = None,
    built_from: int | None = None,
    gather: bool = True,
) -> None:
    """Put rows in place of a table's partitions ``parts`` (all of them by default), with one commit.

    A partition without new rows loses its earlier ones.  Other partitions stay as they are.  Rows of a counted
    table may say how often they stand there (``COPIES``); otherwise each stands for itself.  ``gather`` is
    that of ``write_day_partitioned``.
    """
    version, names = new_version(), table.schema.fieldNames()
    if table.counted:
        names = [*names, COPIES]
        rows = rows if COPIES in rows.columns else rows.withColumn(COPIES, F.lit(1).cast("long"))
    write_day_partitioned(rows.select(names), version_path(table.path, version), table.part_col, gather)
    commit(rows.sparkSession, table.log, version, {table.path: parts}, built_from)


def scan_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    date_col: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read a day-partitioned table, optionally only for ``[start, end)``.

    The schema is explicit, so the partition column keeps its date type and an empty or
    missing partition set still reads.  The range filter lands on the partition column and
    becomes a partition filter: only the directories of the range are listed and read.
    Columns come back in schema order.
    """
    df = spark.read.schema(schema).parquet(path).select(schema.fieldNames())
    if date_col is not None and (start is not None or end is not None):
        if start is None or end is None:
            raise ValueError("give both start and end")
        df = df.where(in_range(date_col, start, end))
    return df


def count_by_date(df: DataFrame, date_col: str, source: str) -> DataFrame:
    """``(source, day, n_rows)`` per date value, NULL being its own group."""
    return (
        df.groupBy(F.col(date_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(source).alias("source"), "day", "n_rows")
    )


def materialize_query(df: DataFrame, dest: str) -> None:
    """Store a query result as a Parquet table at ``dest``, replacing earlier content."""
    df.write.mode("overwrite").parquet(dest)
