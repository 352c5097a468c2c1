"""Loading landed files into the environment's day-partitioned source tables.

Every load writes its rows into a version of its own and makes it visible with one commit
(``sources.versions``): the rows of all sources, the quarantined lines and the list of loaded
files appear together or not at all.  So readers never see half a load, a load that stopped
leaves nothing behind that counts, and it can simply be started again:

* a full load replaces the tables;
* an incremental load adds the files that no earlier load committed;
* ``reload_files`` replaces the rows of files that arrived again with another content.

Rows keep their lineage (``file_name``, ``line_no``).  Bad lines go to a quarantine table with file
name, line number and reason, partitioned by landing day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carousel_analytics import schemas
from carousel_analytics.sources.landing import (
    LINEAGE,
    SourceSpec,
    bad_lines,
    classify,
    classify_all,
    good_rows,
)
from carousel_analytics.sources.tables import (
    count_by_date,
    quarantine_path,
    raw_table_path,
    write_day_partitioned,
)
from carousel_analytics.sources.versions import (
    StoredTable,
    commit,
    in_parts,
    new_version,
    read_committed,
    read_table,
    version_path,
)

MANIFEST = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("checksum", T.LongType()),
    ]
)

QUARANTINE_TABLE = T.StructType(
    [f for f in schemas.QUARANTINE.fields] + [T.StructField("landing_day", T.DateType())]
)


def manifest_path(root: str, env: str) -> str:
    return f"{root}/{env}/raw/_manifest"


def load_log(root: str, env: str) -> str:
    """The log of the environment's committed loads."""
    return f"{root}/{env}/raw/_commits"


def committed_files(spark: SparkSession, root: str, env: str) -> DataFrame:
    """Files whose rows are committed to the environment's tables."""
    return read_committed(spark, load_log(root, env), manifest_path(root, env), MANIFEST)


def _judged(lines: DataFrame, spec: SourceSpec, headers: DataFrame | None = None) -> DataFrame:
    """The lines with their verdicts and typed columns, parsed once; only bad lines are kept as text."""
    is_bad = ~F.col("verdict").isin("good", "header", "blank")
    return classify(lines, spec, headers).withColumn("body", F.when(is_bad, F.col("body"))).checkpoint()


def write_source(
    lines: DataFrame, spec: SourceSpec, root: str, env: str, version: str, headers: DataFrame | None = None
) -> list[str]:
    """Write one source's good rows and bad lines as a version; returns the tables written.

    ``headers`` (``file_name, header``) supplies CSV headers of files whose first line is
    not among ``lines``, as when a stream delivers a file over several batches.
    """
    classified = _judged(lines, spec, headers)
    table, quarantine = raw_table_path(root, env, spec.table_name), quarantine_path(root, env, spec.source)
    rows = good_rows(classified, spec, lineage=True)
    write_day_partitioned(rows, version_path(table, version), spec.partition_column)
    write_day_partitioned(bad_lines(classified), version_path(quarantine, version), "landing_day")
    return [table, quarantine]


def loaded_table(spec: SourceSpec, root: str, env: str) -> StoredTable:
    """A source table with the file and line that each row came from."""
    lineage = [schemas.LANDING_LINES[c] for c in LINEAGE]
    schema = T.StructType(spec.schema.fields + lineage)
    return StoredTable(raw_table_path(root, env, spec.table_name), load_log(root, env), schema, spec.partition_column)


def quarantine_table(source: str, root: str, env: str) -> StoredTable:
    return StoredTable(quarantine_path(root, env, source), load_log(root, env), QUARANTINE_TABLE, "landing_day")


def file_list(lines: DataFrame) -> DataFrame:
    """Every file of the lines, with its size in bytes (each line ends with one newline) and a checksum of
    its lines in their places."""
    return lines.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("landed_at").alias("landed_at"),
        F.sum(F.octet_length("body") + 1).cast("long").alias("n_bytes"),
        F.bit_xor(F.xxhash64("line_no", "body")).alias("checksum"),
    )


def ingest_sources(
    spark: SparkSession,
    lines: DataFrame,
    specs: list[SourceSpec],
    root: str,
    env: str,
    *,
    incremental: bool = False,
) -> None:
    """Load landed lines into one day-partitioned table per source.

    A full load (default) replaces the tables and the list of loaded files.  An incremental
    load skips the files on that list and adds the rest.
    """
    if incremental:
        done = committed_files(spark, root, env).select("source", "file_name")
        lines = lines.join(done, ["source", "file_name"], "left_anti")
    version, manifest = new_version(), manifest_path(root, env)
    tables = [t for spec in specs for t in write_source(lines, spec, root, env, version)]
    file_list(lines).write.parquet(version_path(manifest, version))
    replaced = [] if incremental else None
    commit(spark, load_log(root, env), version, {t: replaced for t in [*tables, manifest]})


def _replace_files(stored: DataFrame, new: DataFrame, files: DataFrame, table: StoredTable, version: str) -> list:
    """Write the partitions that hold old or new rows of some files: the rows of all other files as they
    were, and the new ones.  Returns the partitions' dates."""
    old = stored.join(files, "file_name", "left_semi").select(table.part_col)
    parts = [r[0] for r in old.union(new.select(table.part_col)).distinct().collect()]  # one for each day
    kept = stored.where(in_parts(table.part_col, parts)).join(files, "file_name", "left_anti")
    rows = kept.select(table.schema.fieldNames()).union(new.select(table.schema.fieldNames()))
    write_day_partitioned(rows, version_path(table.path, version), table.part_col)
    return parts


def reload_files(spark: SparkSession, lines: DataFrame, specs: list[SourceSpec], root: str, env: str) -> int:
    """Load files that may have been loaded before, and return how many had another content (or were new).

    A file counts with its latest content only, on whatever days its rows lie.  Files with the size
    and checksum of the load before are not parsed again.  Only days that hold rows of a changed file are
    written, and one commit replaces them in all tables, with the quarantined lines and the list of
    files, so readers never see old and new rows of a file together.
    """
    known, manifest = committed_files(spark, root, env), manifest_path(root, env)
    content = ["source", "file_name", "n_lines", "n_bytes", "checksum"]
    changed = file_list(lines).join(known, content, "left_anti").checkpoint()
    n_changed = changed.count()
    if not n_changed:
        return 0
    version, replaced = new_version(), {manifest: None}
    for spec in specs:
        files = changed.where(F.col("source") == spec.source).select("file_name")
        own = lines.where(F.col("source") == spec.source).join(files, "file_name", "left_semi")
        judged = _judged(own, spec)
        for table, new in (
            (loaded_table(spec, root, env), good_rows(judged, spec, lineage=True)),
            (quarantine_table(spec.source, root, env), bad_lines(judged)),
        ):
            parts = _replace_files(read_table(spark, table), new, files, table, version)
            if parts:
                replaced[table.path] = parts
    rest = known.join(changed, ["source", "file_name"], "left_anti")
    rest.unionByName(changed).write.parquet(version_path(manifest, version))
    commit(spark, load_log(root, env), version, replaced)
    return n_changed


def store_verdicts(lines: DataFrame, specs: list[SourceSpec], root: str, env: str) -> DataFrame:
    """The verdict on every line; the bad ones replace the content of the quarantine tables."""
    is_bad = ~F.col("verdict").isin("good", "header", "blank")
    judged = classify_all(lines, specs).withColumn("body", F.when(is_bad, F.col("body"))).checkpoint()
    version = new_version()
    tables = {spec.source: quarantine_path(root, env, spec.source) for spec in specs}
    for source, table in tables.items():
        bad = bad_lines(judged.where(F.col("source") == source))
        write_day_partitioned(bad, version_path(table, version), "landing_day")
    commit(lines.sparkSession, load_log(root, env), version, {t: None for t in tables.values()})
    return judged.select("file_name", "line_no", "source", "verdict")


def read_loaded(spark: SparkSession, spec: SourceSpec, root: str, env: str) -> DataFrame:
    """A loaded source table (without lineage columns)."""
    return read_table(spark, loaded_table(spec, root, env)).select(spec.schema.fieldNames())


def read_quarantine(spark: SparkSession, root: str, env: str, source: str) -> DataFrame:
    return read_table(spark, quarantine_table(source, root, env))


def loaded_counts(spark: SparkSession, specs: list[SourceSpec], root: str, env: str) -> DataFrame:
    """``source, day, n_rows`` of every loaded table, NULL dates as their own row."""
    out = None
    for spec in specs:
        part = count_by_date(read_loaded(spark, spec, root, env), spec.partition_column, spec.source)
        out = part if out is None else out.unionByName(part)
    return out


def _wall_clock(t: dt.datetime) -> F.Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def landed_before(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Lines of the files that landed strictly before ``cutoff``."""
    return lines.where(F.col("landed_at") < _wall_clock(cutoff))


def landed_from(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Lines of the files that landed at or after ``cutoff``."""
    return lines.where(F.col("landed_at") >= _wall_clock(cutoff))
