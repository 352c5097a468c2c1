"""Weekly model releases and comparisons of stored tables.  All rows are made up for the tests."""

import datetime as dt

import pytest

from carousel_analytics.operators.models import fit_tap_model
from carousel_analytics.plans import comparison, release
from tests.helpers import normalize_rows, spark_rows

WEEKS = [dt.date(2025, 3, d) for d in (1, 8, 15, 22)]


def compact(spark, *tap_rates):
    """Feature rows whose tap rate depends on the past taps: (past taps, taps among 100 prints)."""
    rows = [(y, 1, past, 0, 0.0, n) for past, taps in tap_rates for y, n in ((1, taps), (0, 100 - taps)) if n]
    schema = "bol_tap_same_day long, q_prints_past long, q_taps_past long, q_pays_past long, sum_pays_past double, weight long"
    return spark.createDataFrame(rows, schema)


def test_a_worse_model_is_not_put_to_use(spark, tmp_path):
    table = release.releases_table(str(tmp_path), "dev")
    good, bad, silent = compact(spark, (0, 10), (1, 60)), compact(spark, (0, 60), (1, 10)), compact(spark, (0, 0), (1, 0))
    assert release.model_in_use(spark, table) is None

    def decide(train, judged, week):
        release.release_tap_model(train, judged, WEEKS[week], table)
        (row,) = [r for r in release.read_table(spark, table).collect() if r.pivot_date == WEEKS[week]]
        return row

    week = dt.timedelta(days=7)
    none = decide(silent, good, 0)
    assert (none.n_rows, none.new_loss, none.model_pivot) == (200, None, None)
    first = decide(good, good, 1)
    assert first.current_loss is None and first.model_pivot == WEEKS[1] - week
    worse = decide(bad, good, 2)
    assert worse.new_loss > worse.current_loss and worse.model_pivot == WEEKS[1] - week
    same = decide(good, good, 3)
    assert abs(same.new_loss - first.new_loss) < 1e-6 and same.model_pivot == WEEKS[3] - week
    assert release.model_in_use(spark, table)[0] == WEEKS[3] - week
    # A re-run of the third week on other rows replaces its decision.
    assert decide(bad, bad, 2).model_pivot == WEEKS[2] - week
    assert release.read_table(spark, table).count() == 4


def test_compared_tables_may_hold_any_columns(spark, tmp_path):
    schema = "day date, row struct<a: int>, tags array<string>, n_main map<string, int>"
    day = dt.date(2025, 4, 1)
    a, b, c = (day, (1,), ["x"], {"k": 1}), (None, None, None, None), (None, (None,), [], {})
    main = spark.createDataFrame([a, a, a, b, c], schema)
    dev = spark.createDataFrame([a, b, b], schema)
    got = comparison.compare_tables(main, dev, "day", str(tmp_path / "differences"))
    assert normalize_rows(spark_rows(got)) == normalize_rows([(day, 3, 1, 1), (None, 2, 2, 1)])
    kept = spark.read.parquet(str(tmp_path / "differences" / "version=*")).select("n_main", "n_dev")
    assert normalize_rows(spark_rows(kept)) == [(1, 0), (1, 2), (3, 1)]
    same = comparison.compare_tables(main, main, "day", str(tmp_path / "none"))
    assert all(r.n_main == r.n_dev == r.n_common for r in same.collect())
    empty = comparison.compare_tables(main, dev.limit(0).drop("tags"), "day", str(tmp_path / "empty"))
    assert {(r.n_main, r.n_dev, r.n_common) for r in empty.collect()} == {(3, 0, 0), (2, 0, 0)}
