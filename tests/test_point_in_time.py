"""Training rows whose history had landed in time."""

import datetime as dt

from carousel_analytics import schemas
from carousel_analytics.plans import point_in_time
from tests.helpers import assert_same_rows, duck, normalize_rows, spark_rows


def test_training_set_matches_sql_and_a_rerun_replaces_it(spark, odd_dir, tmp_path):
    for _ in range(2):
        rows = point_in_time.run_point_in_time_training_set(spark, odd_dir, root=str(tmp_path))
        assert_same_rows(rows, duck(odd_dir), point_in_time.POINT_IN_TIME_TRAINING_SET_SQL)


def test_files_landing_after_scoring_change_labels_only(spark):
    """Rows made up for the test: one user, one offer."""
    pivot = dt.date(2025, 4, 8)
    early, late = dt.datetime(2025, 4, 1, 3, 59), dt.datetime(2025, 4, 1, 4)
    event = "user_id long, event_data struct<position: long, value_prop: string>, day date, landed_at timestamp_ntz"
    shown = (1, (0, "a"), dt.date(2025, 3, 20), early)
    label = (1, (0, "a"), dt.date(2025, 4, 2), late)
    pay = (dt.date(2025, 3, 20), 5, 1, "a")

    def features(prints, taps, pays):
        pays = spark.createDataFrame(pays, "pay_date date, total int, user_id long, value_prop string, landed_at timestamp_ntz")
        pays = pays.withColumn("total", pays.total.cast(schemas.PAYS["total"].dataType))
        rows = point_in_time.point_in_time_features(
            spark.createDataFrame(prints, event), spark.createDataFrame(taps, event), pays, [pivot]
        )
        return normalize_rows(spark_rows(rows.drop("pivot_date", "user_id", "value_prop", "position", "day")))

    in_time = [shown, label], [shown], [(*pay, early)]
    assert features(*in_time) == [(0, 1, 1, 1, 5.0, 1)]
    too_late = (*shown[:3], late)
    assert features(in_time[0] + [too_late], [shown, too_late, label, label], [(*pay, early), (*pay, late)]) == [
        (1, 1, 1, 1, 5.0, 2)
    ]
    assert features([label], [too_late], [(*pay, early)]) == [(0, 0, 0, 0, 0.0, 1)]
