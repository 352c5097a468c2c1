import pytest

from carousel_analytics.plans import features
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
def test_carousel_features_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = features.run_carousel_features(spark, tables)
    assert_same_rows(df, duck(tables), features.CAROUSEL_FEATURES_SQL)


def test_custom_windows_matches_sql(spark, sf01):
    df = features.run_carousel_features_custom_windows(spark, sf01)
    assert_same_rows(df, duck(sf01), features.CAROUSEL_FEATURES_CUSTOM_WINDOWS_SQL)
