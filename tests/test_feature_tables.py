"""Backfill, stored product tables, the daily run, the SQL form and feature summaries."""

import datetime as dt

import pytest

from carousel_analytics.plans import daily, features, summaries
from tests.helpers import assert_same_rows, duck, normalize_rows, spark_rows


def test_daily_run_stores_features(spark, sf01, tmp_path):
    df = daily.run_daily_feature_run(spark, sf01, root=str(tmp_path))
    assert_same_rows(df, duck(sf01), features.CAROUSEL_FEATURES_SQL)
    before = normalize_rows(spark_rows(df))
    again = daily.run_daily_feature_run(spark, sf01, root=str(tmp_path))
    assert normalize_rows(spark_rows(again)) == before


def test_daily_run_stops_when_a_day_is_missing(spark, sf01, tmp_path):
    # The taps outage day falls in the label week of this pivot.
    with pytest.raises(daily.SourcesNotReady):
        daily.run_daily_feature_run(spark, sf01, pivot="2025-04-20", root=str(tmp_path))
    import os

    assert not os.path.exists(f"{tmp_path}/dev/product/carousel_features")


@pytest.mark.parametrize(
    "run,sql",
    [
        (summaries.run_feature_summary, summaries.FEATURE_SUMMARY_SQL),
        (summaries.run_feature_histograms, summaries.FEATURE_HISTOGRAMS_SQL),
        (summaries.run_feature_summary_by_pivot, summaries.FEATURE_SUMMARY_BY_PIVOT_SQL),
        (summaries.run_feature_drift_psi, summaries.FEATURE_DRIFT_PSI_SQL),
    ],
)
def test_summaries_match_sql(spark, sf01, run, sql):
    assert_same_rows(run(spark, sf01), duck(sf01), sql)


def test_sample_is_reproducible_subset(spark, sf01):
    a = summaries.run_sample_features(spark, sf01)
    b = summaries.run_sample_features(spark, sf01)
    rows_a, rows_b = normalize_rows(spark_rows(a)), normalize_rows(spark_rows(b))
    assert rows_a == rows_b
    full = features.run_carousel_features(spark, sf01)
    counts = {r.value_prop: r["count"] for r in full.groupBy("value_prop").count().collect()}
    kept = {r.value_prop: r["count"] for r in a.groupBy("value_prop").count().collect()}
    for vp, n in counts.items():
        k = kept.get(vp, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1, (vp, n, k)
    assert a.subtract(full).count() == 0
