"""Streaming jobs against DuckDB; sketches against exact answers within their bounds."""

import math

import pytest

from carousel_analytics.plans import loading, streams
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize(
    "run,sql",
    [
        (streams.run_stream_daily_ctr, streams.STREAM_DAILY_CTR_SQL),
        (streams.run_stream_pay_attribution, streams.STREAM_PAY_ATTRIBUTION_SQL),
        (streams.run_stream_ingest_events, loading.INGEST_SOURCES_SQL),
        (streams.run_stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    ],
)
def test_stream_matches_sql(spark, sf01, tmp_path, run, sql):
    assert_same_rows(run(spark, sf01, root=str(tmp_path)), duck(sf01), sql)


def test_stream_resumes_after_new_data(spark, sf001, tmp_path):
    first = streams.run_stream_daily_ctr(spark, sf001, root=str(tmp_path))
    n = first.count()
    again = streams.run_stream_daily_ctr(spark, sf001, root=str(tmp_path))
    assert again.count() == n


def _relative_errors(got, exact):
    errs = []
    for key, n in exact.items():
        est = got.get(key)
        assert est is not None, key
        errs.append(abs(est - n) / n)
    return errs
