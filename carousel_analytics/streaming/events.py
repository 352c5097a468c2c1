"""Streaming aggregations and joins over prints, taps and pays as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators.history import keys_present
from carousel_analytics.operators.joins import replicate


def daily_ctr(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Running prints and taps per day, offer and slot, and their ratio.

    No watermark: a late row still updates its day.  The state is one row per (day, offer,
    slot), so it grows with the calendar and the offer list, not with traffic.
    """
    keys = ["day", "value_prop", "position"]
    p = flatten_event_data(prints).select(*keys, F.lit(1).alias("_p"), F.lit(0).alias("_t"))
    t = flatten_event_data(taps).select(*keys, F.lit(0).alias("_p"), F.lit(1).alias("_t"))
    return (
        p.unionByName(t)
        .where(F.col("day").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("_p").cast("long").alias("n_prints"), F.sum("_t").cast("long").alias("n_taps"))
        .withColumn(
            "ctr", F.when(F.col("n_prints") > 0, F.col("n_taps") / F.col("n_prints"))
        )
    )


def write_complete(result: DataFrame, dest: str, checkpoint: str) -> StreamingQuery:
    """Keep ``dest`` equal to the latest complete result of a streaming aggregation."""

    def replace(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(dest)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


PAIR_KEYS = ["user_id", "value_prop", "day"]
PAIR_ROWS = (
    "user_id bigint, value_prop string, total decimal(18,2), position bigint, is_pay boolean, day date, batch bigint"
)
PAIRS = "pay_date date, user_id bigint, value_prop string, total decimal(18,2), tap_position bigint"


def start_pay_attribution(pays: DataFrame, taps: DataFrame, dest: str, checkpoint: str) -> StreamingQuery:
    """Pair each pay with the same-day taps of the same user and offer as both arrive.

    All rows are kept in ``{dest}/rows`` by day, so a pair is found however late one side is.  A
    batch reads the days it touches only, and old days can be dropped as whole folders.  It
    writes its rows and its pairs under its own number, which a replay replaces.
    """
    y = pays.select("user_id", "value_prop", "total", F.lit(None).cast("long").alias("position"),
                    F.lit(True).alias("is_pay"), F.col("pay_date").alias("day"))
    t = flatten_event_data(taps).select("user_id", "value_prop", F.lit(None).cast("decimal(18,2)").alias("total"),
                                        "position", F.lit(False).alias("is_pay"), "day")

    def pair(rows: DataFrame, number: int) -> None:
        spark = rows.sparkSession
        (
            rows.withColumn("batch", F.lit(number).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(f"{dest}/rows")
        )
        stored = spark.read.schema(PAIR_ROWS).parquet(f"{dest}/rows").where(F.col("batch") <= number)
        days = [r.day for r in stored.where(F.col("batch") == number).select("day").distinct().collect()]
        known = stored.where(F.col("day").isin(days)).withColumn("is_new", F.col("batch") == number)
        n = F.count(F.lit(1))
        own_pays = known.where("is_pay").groupBy(*PAIR_KEYS, "total", "is_new").agg(n.alias("n_pays"))
        own_taps = known.where("NOT is_pay").groupBy(*PAIR_KEYS, "position", F.col("is_new").alias("new_tap")).agg(n.alias("n_taps"))
        found = own_pays.join(own_taps, PAIR_KEYS).where("is_new OR new_tap").select(
            F.col("day").alias("pay_date"), "user_id", "value_prop", "total",
            F.col("position").alias("tap_position"), (F.col("n_pays") * F.col("n_taps")).alias("_n"),
        )
        replicate(found, "_n").write.mode("overwrite").parquet(f"{dest}/pairs/batch={number}")

    return (
        y.unionByName(t)
        .where(keys_present(PAIR_KEYS))
        .writeStream.foreachBatch(pair)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_pairs(spark: SparkSession, dest: str) -> DataFrame:
    """All pairs found so far."""
    pairs = spark.createDataFrame([], PAIRS).schema
    return spark.read.schema(pairs).parquet(f"{dest}/pairs").select(pairs.fieldNames())
