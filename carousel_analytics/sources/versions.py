"""Tables whose content changes by a commit, never by overwriting files.

Every write puts its rows into a folder of its own, ``{table}/version=<id>``.  Readers do not
see it until a commit names it, together with the partitions it replaces.  A commit is one
small file, so it is there as a whole or not at all: readers always see one complete state, and
a failed write leaves the table as it was.  Replaced versions stay on disk until the storage's
own retention removes them; ``replaced_folders`` lists them.

A log has one writer at a time.  It holds a short row for each write and table.

A counted table keeps equal rows once, with their number, and gives all of them back when it is read.  What
is written and shuffled then grows with the different rows, however often one of them is repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carousel_analytics.operators.joins import replicate

COMMITS = "number long, version string, table string, whole boolean, parts array<date>, built_from long"

# How many equal rows a row of a counted table stands for.
COPIES = "_copies"
# Rows with more copies are dealt over all tasks before they are repeated.
FEW_COPIES = 16


@dataclass(frozen=True)
class StoredTable:
    """Where a table lies, the log that commits it, its columns, the date it is partitioned by, and whether it
    is a counted table."""

    path: str
    log: str
    schema: T.StructType
    part_col: str | None = None
    counted: bool = False


def new_version() -> str:
    return f"v{uuid.uuid4().hex}"


def version_path(table: str, version: str) -> str:
    return f"{table}/version={version}"


def commits(spark: SparkSession, log: str) -> list:
    """The commits of a log in order; none if it does not exist yet."""
    try:
        return spark.read.schema(COMMITS).parquet(log).orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def last_commit(spark: SparkSession, log: str) -> int:
    """The number of the latest commit; -1 if there is none."""
    return max((c.number for c in commits(spark, log)), default=-1)


def commit(
    spark: SparkSession,
    log: str,
    version: str,
    replaced: dict[str, Sequence[dt.date | None] | None],
    built_from: int | None = None,
) -> None:
    """Make a version visible in all tables of ``replaced`` at once.

    For each table it names the partitions that the version replaces: None stands for all of
    them, an empty list adds the rows to those already there.  A None in the list is the partition of
    rows without a date.  ``built_from`` notes the last commit of the sources that a derived
    table was built from.
    """
    number = last_commit(spark, log) + 1
    rows = [
        (number, version, table, parts is None, list(parts or []), built_from) for table, parts in replaced.items()
    ]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(log)


def _live(spark: SparkSession, log: str, table: str) -> dict[str, set]:
    """The versions that readers of a table need, each with its partitions that were replaced since."""
    live: dict[str, tuple[set, set]] = {}  # version: partitions it replaced, partitions replaced since
    for c in commits(spark, log):
        if c.table != table:
            continue
        if c.whole:
            live = {}
        for _, hidden in live.values():
            hidden.update(c.parts)
        live = {v: (own, hidden) for v, (own, hidden) in live.items() if not own or own - hidden}
        live[c.version] = (set(c.parts), set())
    return {version: hidden for version, (_, hidden) in live.items()}


def in_parts(col: str, parts: Collection[dt.date | None]) -> Column:
    """True where a row's date is one of the given partitions, of which None holds rows without a date."""
    dates = sorted(p for p in parts if p is not None)
    return F.when(F.col(col).isNull(), F.lit(None in parts)).otherwise(F.col(col).isin(dates))


def read_committed(
    spark: SparkSession, log: str, table: str, schema: T.StructType, part_col: str | None = None
) -> DataFrame:
    """The current rows of a table, in schema order; no rows if nothing was committed."""
    live = _live(spark, log, table)
    if not live:
        return spark.createDataFrame([], schema)
    stored = T.StructType(schema.fields + [T.StructField("version", T.StringType())])
    df = spark.read.schema(stored).option("basePath", table).parquet(*[version_path(table, v) for v in live])
    for version, hidden in live.items():
        if hidden:
            df = df.where(~((F.col("version") == version) & in_parts(part_col, hidden)))
    return df.select(schema.fieldNames())


def read_counted(spark: SparkSession, table: StoredTable) -> DataFrame:
    """The rows of any table as they are stored, with the number of times that each stands there (``COPIES``)."""
    schema = T.StructType([*table.schema.fields, *([T.StructField(COPIES, T.LongType())] if table.counted else [])])
    rows = read_committed(spark, table.log, table.path, schema, table.part_col)
    one = F.lit(1).cast("long")
    return rows.withColumn(COPIES, F.coalesce(COPIES, one) if table.counted else one)


def read_table(spark: SparkSession, table: StoredTable) -> DataFrame:
    """The current rows of a table, repeated ones included."""
    rows, names = read_counted(spark, table), table.schema.fieldNames()
    if not table.counted:
        return rows.select(names)
    few = rows.where(F.col(COPIES) <= FEW_COPIES).select(*names, F.explode(F.sequence(F.lit(1).cast("long"), COPIES)))
    return few.select(names).union(replicate(rows.where(F.col(COPIES) > FEW_COPIES), COPIES).select(names))


def read_latest(spark: SparkSession, log: str, table: str) -> DataFrame:
    """A table whose every write replaces all of it, with the columns that the last write gave it."""
    (version,) = _live(spark, log, table)
    return spark.read.parquet(version_path(table, version))


def replaced_folders(spark: SparkSession, table: StoredTable) -> list[str]:
    """The folders on disk that no reader of the table's current state needs.

    These are versions that were replaced or never committed, and replaced partitions of others.
    Readers that started earlier may still be using them, and a running load writes into one of them.
    """
    live = _live(spark, table.log, table.path)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = []
    for version in files.listStatus(path):
        name = version.getPath().getName()
        if not name.startswith("version="):
            continue
        hidden = live.get(name.removeprefix("version="))
        if hidden is None:
            found.append(f"{table.path}/{name}")
        elif hidden:
            gone = {f"{table.part_col}={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in hidden}
            parts = {p.getPath().getName() for p in files.listStatus(version.getPath())}
            found += [f"{table.path}/{name}/{p}" for p in sorted(gone & parts)]
    return sorted(found)
