"""Landed-file jobs against DuckDB statements that parse the same lines independently."""

import pytest

from carousel_analytics.plans import loading
from tests.helpers import assert_same_rows, duck

CASES = {
    "validate_landing_lines": (loading.run_validate_landing_lines, loading.VALIDATE_LANDING_LINES_SQL),
    "read_pays_csv": (loading.run_read_pays_csv, loading.READ_PAYS_CSV_SQL),
    "read_event_lines": (loading.run_read_event_lines, loading.READ_EVENT_LINES_SQL),
    "quarantine_summary": (loading.run_quarantine_summary, loading.QUARANTINE_SUMMARY_SQL),
    "landing_file_manifest": (loading.run_landing_file_manifest, loading.LANDING_FILE_MANIFEST_SQL),
    "late_arrivals": (loading.run_late_arrivals, loading.LATE_ARRIVALS_SQL),
    "schema_drift_report": (loading.run_schema_drift_report, loading.SCHEMA_DRIFT_REPORT_SQL),
    "ingest_prints": (loading.run_ingest_prints, loading.INGEST_PRINTS_SQL),
    "ingest_taps": (loading.run_ingest_taps, loading.INGEST_TAPS_SQL),
    "ingest_pays": (loading.run_ingest_pays, loading.INGEST_PAYS_SQL),
    "ingest_sources": (loading.run_ingest_sources, loading.INGEST_SOURCES_SQL),
    "merge_new_landing_files": (loading.run_merge_new_landing_files, loading.INGEST_SOURCES_SQL),
    "end_to_end_daily": (loading.run_end_to_end_daily, loading.END_TO_END_DAILY_SQL),
    "partition_by_day": (loading.run_partition_by_day, loading.PARTITION_BY_DAY_SQL),
    "scan_day_range": (loading.run_scan_day_range, loading.SCAN_DAY_RANGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_loading_matches_sql(spark, sf01, tmp_path, name):
    run, sql = CASES[name]
    kwargs = {"root": str(tmp_path)} if "root" in run.__code__.co_varnames else {}
    assert_same_rows(run(spark, sf01, **kwargs), duck(sf01), sql)


@pytest.mark.parametrize(
    "name", ["validate_landing_lines", "read_pays_csv", "read_event_lines", "quarantine_summary"]
)
def test_loading_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, odd_dir), duck(odd_dir), sql)
