"""Loads over several runs: what readers see, restarts, daily runs, and files of any size."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from carousel_analytics.__main__ import main
from carousel_analytics.plans import loading
from carousel_analytics.sources import files
from carousel_analytics.sources.ingest import committed_files, ingest_sources, loaded_counts, write_source
from carousel_analytics.sources.versions import new_version
from tests.helpers import assert_same_rows, duck, normalize_rows, spark_rows


def _write_landed_files(tables_dir, dest):
    """The landed lines as the files they came from, beside the load configuration."""
    shutil.copy(f"{tables_dir}/source_specs.parquet", dest)
    rows = duck(tables_dir).execute("SELECT file_name, body FROM landing_lines ORDER BY file_name, line_no")
    for name, body in rows.fetchall():
        path = os.path.join(dest, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", newline="") as f:
            f.write(body + "\n")


def test_stopped_load_is_invisible_and_can_be_run_again(spark, sf001, tmp_path):
    lines, specs = loading.read_landing(spark, sf001)
    root = str(tmp_path)
    first = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0)
    ingest_sources(spark, first, specs, root, "dev")
    before = normalize_rows(spark_rows(loaded_counts(spark, specs, root, "dev")))
    # Stopped after one source was written.
    write_source(lines, specs[0], root, "dev", new_version())
    assert normalize_rows(spark_rows(loaded_counts(spark, specs, root, "dev"))) == before
    for _ in range(2):
        ingest_sources(spark, lines, specs, root, "dev", incremental=True)
        assert_same_rows(loaded_counts(spark, specs, root, "dev"), duck(sf001), loading.INGEST_SOURCES_SQL)


def test_next_daily_run_loads_only_new_files(spark, sf01, tmp_path, monkeypatch):
    loaded = []
    monkeypatch.setattr(
        loading, "ingest_sources", lambda *a, **k: (loaded.append(k["incremental"]), ingest_sources(*a, **k))
    )
    runs = {}
    for pivot in ("2025-03-31", "2025-04-01", "2025-03-31"):
        df = loading.run_end_to_end_daily(spark, sf01, pivot=pivot, root=str(tmp_path))
        rows = normalize_rows(spark_rows(df))
        assert runs.setdefault(pivot, rows) == rows
        if pivot == "2025-04-01":
            assert_same_rows(df, duck(sf01), loading.END_TO_END_DAILY_SQL)
            names = [r.file_name for r in committed_files(spark, str(tmp_path), "dev").collect()]
            assert len(names) == len(set(names))
    # An earlier day that is run again must not see files that landed later.
    assert loaded == [True, True, False]


def test_command_line_goes_from_files_to_features(spark, sf01, tmp_path):
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    landed.mkdir()
    _write_landed_files(sf01, landed)
    assert main(["files_to_features", str(landed), out, "--param", f"root={tmp_path}/wh"]) == 0
    assert_same_rows(spark.read.parquet(out), duck(sf01), loading.FILES_TO_FEATURES_SQL)


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path, split_bytes):
    # Made-up lines of many lengths; the last one has no newline.
    texts = {"a.txt": ["x" * (i * 37 % 90) + str(i) + "\r" * (i % 2) for i in range(900)], "b/c.txt": ["", "é", ""], "d.txt": []}
    for name, rows in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(rows).encode() + b"\n" * (name == "b/c.txt"))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        df = files.landed_lines_from_files(spark, str(tmp_path), "prints")
        got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.body) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == sorted((n.rsplit("/", 1)[-1], i, t) for n, rows in texts.items() for i, t in enumerate(rows, 1))
