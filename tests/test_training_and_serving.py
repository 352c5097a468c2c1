"""Training set, serving features, outage report and stored tables that change by commits."""

import datetime as dt

import pytest

from carousel_analytics import schemas
from carousel_analytics.plans import  loading, serving
from carousel_analytics.streaming import events
from tests.helpers import  normalize_rows, spark_rows


def test_next_carousel_ranks_every_offer(spark, sf001):
    rows = serving.run_next_carousel(spark, sf001).collect()
    users = {}
    for r in rows:
        users.setdefault(r.user_id, []).append((r.slot, -r.score, r.value_prop))
    snapshot = serving.run_serving_feature_snapshot(spark, sf001)
    assert len(rows) == snapshot.select("user_id", "value_prop").distinct().count()
    for offers in users.values():
        offers.sort()
        assert [o[0] for o in offers] == list(range(len(offers)))
        assert [o[1:] for o in offers] == sorted(o[1:] for o in offers)


def test_landing_days_do_not_depend_on_the_time_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = normalize_rows(spark_rows(loading.run_late_arrivals(spark, sf001)))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert normalize_rows(spark_rows(loading.run_late_arrivals(spark, sf001))) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streamed_pairs_survive_late_rows_and_stray_dates(spark, tmp_path):
    """Rows made up for the test: a stray future date comes first, the tap of a pay days later."""
    day, future = dt.date(2025, 3, 1), dt.date(2028, 1, 1)
    tap = lambda user, on: (user, (0, "a"), on)
    deliveries = [
        ([(day, None, 1, "a"), (future, None, 2, "a")], [tap(2, future)]),
        ([(day, None, 3, "a")], [tap(1, day), tap(1, day), tap(3, day), tap(None, day)]),
    ]
    dest = str(tmp_path / "out")
    for rows in deliveries:
        streams = []
        for name, new, schema in zip(("pays", "taps"), rows, (schemas.PAYS, schemas.EVENTS)):
            spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            streams.append(spark.readStream.schema(schema).parquet(str(tmp_path / name)))
        events.start_pay_attribution(*streams, dest, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.user_id for r in events.read_pairs(spark, dest).collect()) == [1, 1, 2, 3]
