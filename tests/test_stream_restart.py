"""A landed-lines stream loaded over many small batches, stopped and restarted.

The landed lines of the sf0.001 tables are written as many small Parquet files (files
split mid-way, so a CSV file's header and its data lines fall into different batches).
Half of the files are streamed, the query stops, the rest arrive, and the query restarts
on its checkpoint.  The tables must equal one full batch load.
"""

import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.plans.loading import read_landing
from carousel_analytics.sources.ingest import ingest_sources, loaded_counts
from carousel_analytics.streaming.landing import landed_line_stream, start_landing_ingest


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_load_survives_restart(spark, sf001, tmp_path):
    lines, specs = read_landing(spark, sf001)
    ordered = lines.withColumn("_chunk", F.floor(F.col("line_no") / 40)).withColumn(
        "_order", F.dense_rank().over(Window.orderBy("landed_at", "file_name", "_chunk"))
    )
    n_chunks = ordered.agg(F.max("_order")).first()[0]
    landing_dir = tmp_path / "landing"
    half = n_chunks // 2
    for lo, hi, part in ((1, half, "a"), (half + 1, n_chunks, "b")):
        (
            ordered.where((F.col("_order") >= lo) & (F.col("_order") <= hi))
            .repartition(12, "_order")
            .select(schemas.LANDING_LINES.fieldNames())
            .write.mode("overwrite")
            .parquet(str(landing_dir / part))
        )

    root, ckpt = str(tmp_path / "wh"), str(tmp_path / "ckpt")
    stream_src = str(tmp_path / "stream_src")
    shutil.copytree(landing_dir / "a", stream_src)
    q = start_landing_ingest(landed_line_stream(spark, stream_src, files_per_batch=3), specs, root, "dev", ckpt)
    q.awaitTermination()
    for f in (landing_dir / "b").glob("*.parquet"):
        shutil.copy(f, f"{stream_src}/b-{f.name}")
    q = start_landing_ingest(landed_line_stream(spark, stream_src, files_per_batch=3), specs, root, "dev", ckpt)
    q.awaitTermination()

    batch_root = str(tmp_path / "batch")
    ingest_sources(spark, lines, specs, batch_root, "dev")
    assert _rows(loaded_counts(spark, specs, root, "dev")) == _rows(loaded_counts(spark, specs, batch_root, "dev"))
