"""Where the stored tables of two environments differ, before a change moves on to the next one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.sources.landing import LINEAGE
from carousel_analytics.sources.versions import COPIES, StoredTable, commit, new_version, read_counted, version_path


def _with_copies(rows: DataFrame) -> DataFrame:
    return rows if COPIES in rows.columns else rows.withColumn(COPIES, F.lit(1).cast("long"))


def differing_rows(main: DataFrame, dev: DataFrame) -> DataFrame:
    """The distinct rows that two tables hold in different numbers: ``row, n_main, n_dev``.

    Two rows are equal if all their columns are, NULL being equal to NULL; their order doesn't matter.  A
    column that only one table has counts as NULL in the other.  Each task counts its equal rows
    before they are shuffled, so much repeated rows are no burden.  Rows may come counted (``COPIES``).
    """
    zero, n = F.lit(0).cast("long"), F.col(COPIES)
    main = _with_copies(main).withColumns({"_main": n, "_dev": zero})
    sides = main.unionByName(_with_copies(dev).withColumns({"_main": zero, "_dev": n}), allowMissingColumns=True)
    row = F.struct(*[c for c in sides.columns if c not in (COPIES, "_main", "_dev")]).alias("row")
    counts = sides.select(row, "_main", "_dev").groupBy("row")
    return counts.agg(F.sum("_main").alias("n_main"), F.sum("_dev").alias("n_dev")).where("n_main <> n_dev")


def compare_tables(main: DataFrame, dev: DataFrame, day: str, dest: str) -> DataFrame:
    """Per day, the rows of both tables and those in common; differing rows are stored at ``dest``.

    A row that stands ``a`` times in one table and ``b`` times in the other is ``min(a, b)`` rows in common.
    Only the differing rows are kept and read again; the counts of all rows read the day column alone.
    Rows may come counted (``COPIES``).
    """
    main, dev = _with_copies(main), _with_copies(dev)
    spark, version = main.sparkSession, new_version()
    differing_rows(main, dev).write.parquet(version_path(dest, version))
    commit(spark, f"{dest}/_commits", version, {dest: None})
    only_main = F.greatest(F.col("n_main") - F.col("n_dev"), F.lit(0))
    zero = F.lit(0).cast("long")
    parts = [
        main.select(F.col(day).alias("day"), F.col(COPIES).alias("n_main"), zero.alias("n_dev"), zero.alias("extra")),
        dev.select(day, zero, COPIES, zero),
        spark.read.parquet(version_path(dest, version)).select(f"row.{day}", zero, zero, only_main),
    ]
    sums = [F.sum(c).alias(c) for c in ("n_main", "n_dev")]
    return reduce(DataFrame.union, parts).groupBy("day").agg(*sums, (F.sum("n_main") - F.sum("extra")).alias("n_common"))


def compare_environments(
    spark: SparkSession, main: dict[str, StoredTable], dev: dict[str, StoredTable], days: dict[str, str], dest: str
) -> DataFrame:
    """``compare_tables`` for every table that both environments hold, as ``table_name, day, ...``.

    ``days`` names the date column of each table.  The file and line that a row came from are not compared.
    """
    found = []
    for name in sorted(main.keys() & dev.keys()):
        rows = [read_counted(spark, env[name]).drop(*LINEAGE) for env in (main, dev)]
        found.append(compare_tables(*rows, days[name], f"{dest}/{name}").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)
