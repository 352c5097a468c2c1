"""Keeping stored features up to date when rows arrive late.

Every stored pivot notes the last load that it was built from.  Later loads say which days they
brought rows for, so the pivots whose look-back holds such a day are known without comparing any
rows.  Only those are built again, all in one job, and one commit replaces them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics.plans.backfill import FEATURES_BY_PIVOT_SQL_TEMPLATE, features_table, weighted_features_at
from carousel_analytics.plans.loading import FEATURES_OF_LANDED_LINES_SQL, read_landing
from carousel_analytics.sources.ingest import ingest_sources, landed_before, load_log, loaded_table, read_loaded
from carousel_analytics.sources.landing import SourceSpec
from carousel_analytics.sources.tables import product_table_path, storage_root, store_table
from carousel_analytics.sources.versions import COPIES, StoredTable, commits, last_commit, read_table, version_path
from carousel_analytics.windows import FeatureWindows, date_range, parse_date


def changed_days(spark: SparkSession, table: StoredTable, since: int) -> list[tuple[int, set[dt.date] | None]]:
    """The commits of a table after number ``since``, each with the days it changed (None: any day)."""
    found = []
    for c in commits(spark, table.log):
        if c.table != table.path or c.number <= since:
            continue
        days = None if c.whole else set(c.parts)
        if days == set():  # rows were added; the day is the folder they lie in
            added = spark.read.schema(table.schema).parquet(version_path(table.path, c.version))
            days = {r[0] for r in added.select(table.part_col).distinct().collect()}
        found.append((c.number, days))
    return found


def stale_pivots(spark: SparkSession, features: StoredTable, specs: list[SourceSpec], root: str, env: str) -> list[dt.date]:
    """The stored pivots that loads since their build can have changed.

    Prints and taps count from the start of the history to the pivot, pays in the history only.
    """
    built = {}
    for c in commits(spark, features.log):
        built = {} if c.whole else built
        built |= {pivot: -1 if c.built_from is None else c.built_from for pivot in c.parts}
    if not built:
        return []
    loads = {s.source: changed_days(spark, loaded_table(s, root, env), min(built.values())) for s in specs}

    def is_stale(pivot: dt.date) -> bool:
        w = FeatureWindows(pivot)
        for source, changes in loads.items():
            first, end = w.history_range if source == "pays" else w.lookback_range
            for number, days in changes:
                if number > built[pivot] and (days is None or any(d and first <= d < end for d in days)):
                    return True
        return False

    return sorted(filter(is_stale, built))


def store_pivots(
    spark: SparkSession, pivots: list[dt.date], dest: str, specs: list[SourceSpec], root: str, env: str
) -> None:
    """Build the features of some pivots from the environment's loaded tables and store them."""
    seen = last_commit(spark, load_log(root, env))  # noted before reading: a load in between makes them stale
    loaded = {s.source: read_loaded(spark, s, root, env) for s in specs}
    rows = weighted_features_at(loaded["prints"], loaded["taps"], loaded["pays"], pivots)
    store_table(rows.withColumnRenamed("weight", COPIES), features_table(dest), pivots, built_from=seen)


def refresh_stale_pivots(
    spark: SparkSession, dest: str, specs: list[SourceSpec], root: str, env: str
) -> list[dt.date]:
    """Bring the stored features up to date with all loads; returns the pivots that were built again.

    Nothing is written if no load since can have changed a pivot.
    """
    stale = stale_pivots(spark, features_table(dest), specs, root, env)
    if stale:
        store_pivots(spark, stale, dest, specs, root, env)
    return stale


def run_refresh_stale_pivots(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-04",
    end: str = "2025-04-15",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Store weekly pivots from the files landed by 04:00 on the last one, load all later files, refresh the
    pivots that they concern, and return the stored table."""
    base = root or f"{storage_root(spark)}/refresh"
    lines, specs = read_landing(spark, tables_dir)
    dest = product_table_path(base, env, "carousel_features")
    cutoff = dt.datetime.combine(parse_date(end), dt.time(4))
    ingest_sources(spark, landed_before(lines, cutoff), specs, base, env)
    store_pivots(spark, date_range(start, end)[::7], dest, specs, base, env)
    ingest_sources(spark, lines, specs, base, env, incremental=True)
    refresh_stale_pivots(spark, dest, specs, base, env)
    return read_table(spark, features_table(dest))


# Feature rows of the weekly pivots 2025-03-04 .. 2025-04-15 over all landed files.
REFRESH_STALE_PIVOTS_SQL = FEATURES_OF_LANDED_LINES_SQL + FEATURES_BY_PIVOT_SQL_TEMPLATE.format(
    start="2025-03-04", end="2025-04-15"
).replace("INTERVAL 1 DAY", "INTERVAL 7 DAY").lstrip().removeprefix("WITH ")
