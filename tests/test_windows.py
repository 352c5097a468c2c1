"""Pivot windows and date validation."""

import datetime as dt

import pytest

from carousel_analytics.windows import FeatureWindows, date_range, parse_date


def test_default_windows_are_half_open_weeks():
    w = FeatureWindows("2020-12-01")
    assert w.label_range == (dt.date(2020, 11, 24), dt.date(2020, 12, 1))
    assert w.history_range == (dt.date(2020, 11, 3), dt.date(2020, 11, 24))
    assert w.lookback_range == (dt.date(2020, 11, 3), dt.date(2020, 12, 1))


def test_custom_windows():
    w = FeatureWindows("2025-04-15", label_weeks=2, history_weeks=6)
    assert w.label_start == dt.date(2025, 4, 1)
    assert w.history_start == dt.date(2025, 2, 18)


@pytest.mark.parametrize("bad", ["2025-13-01", "2025-02-30", "01/02/2025", "2025-2-3", "", None, "2025-04-01 00:00"])
def test_malformed_dates_are_rejected(bad):
    with pytest.raises((ValueError, TypeError)):
        parse_date(bad)


def test_windows_reject_empty_lengths():
    with pytest.raises(ValueError):
        FeatureWindows("2025-04-01", label_weeks=0)


def test_date_range_is_closed():
    assert date_range("2025-04-29", "2025-05-01") == [
        dt.date(2025, 4, 29), dt.date(2025, 4, 30), dt.date(2025, 5, 1)
    ]
    with pytest.raises(ValueError):
        date_range("2025-05-02", "2025-05-01")


def test_source_specs_reject_unknown_formats(spark):
    from carousel_analytics.sources.landing import read_specs

    specs = spark.createDataFrame(
        [("prints", "xml", "day", 0, None, "prints")],
        "source string, file_format string, partition_column string, header_lines int, delimiter string, table_name string",
    )
    with pytest.raises(ValueError):
        read_specs(specs)
