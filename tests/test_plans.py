"""Physical plans: pruning reaches the scans, no Python or cartesian steps in the hot path."""

import datetime as dt

from carousel_analytics import schemas
from carousel_analytics.plans import features
from carousel_analytics.sources.tables import read_sources, scan_table, write_day_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_prunes_and_stays_in_the_jvm(spark, sf001):
    df = features.run_carousel_features(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-03-25), LessThan(day,2025-04-01)" in plan
    assert "ReadSchema: struct<user_id:bigint,event_data:struct<position:bigint,value_prop:string>,day:date>" in plan
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_day_range_scan_prunes_partitions(spark, sf001, tmp_path):
    (taps,) = read_sources(spark, sf001, "taps")
    dest = str(tmp_path / "taps")
    write_day_partitioned(taps, dest, "day")
    df = scan_table(spark, dest, schemas.EVENTS, "day", dt.date(2025, 3, 4), dt.date(2025, 4, 1))
    plan = _plan(df)
    part = plan[plan.index("PartitionFilters: ["):]
    part = part[: part.index("]")]
    assert "2025-03-04" in part and "2025-04-01" in part
    days = {r.day for r in df.select("day").distinct().collect()}
    assert days and all(dt.date(2025, 3, 4) <= d < dt.date(2025, 4, 1) for d in days)


def test_rows_of_one_hot_key_come_from_many_tasks(spark):
    from pyspark.sql import functions as F

    from carousel_analytics.operators.joins import replicate

    hot = spark.createDataFrame([(1, "a", 40_000), (2, "b", 3)], "user_id long, value_prop string, n long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = replicate(hot, "n", "copy").groupBy("user_id", F.spark_partition_id().alias("task")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("copy").alias("copies")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    own = [t.n for t in tasks if t.user_id == 1]
    assert sum(own) == sum(t.copies for t in tasks if t.user_id == 1) == 40_000
    assert len(own) > 2 and max(own) < 30_000
    assert sum(t.n for t in tasks if t.user_id == 2) == 3
