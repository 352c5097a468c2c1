"""Streams over tables that are stored as one file or as a folder of files."""

import pytest

from carousel_analytics.plans import streams
from tests.helpers import normalize_rows, spark_rows

JOBS = [streams.run_stream_daily_ctr, streams.run_stream_pay_attribution, streams.run_stream_late_rows, streams.run_stream_ingest_events]


@pytest.mark.parametrize("job", JOBS)
def test_a_folder_of_files_streams_like_one_file(spark, sf001, tmp_path, job):
    for name in ("prints", "taps", "pays", "landing_lines", "source_specs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    results = [job(spark, tables, root=f"{tmp_path}/out-{k}") for k, tables in enumerate((sf001, str(tmp_path)))]
    assert normalize_rows(spark_rows(results[0])) == normalize_rows(spark_rows(results[1]))
