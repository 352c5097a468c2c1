"""Streaming jobs run to completion over the current tables (``availableNow`` triggers),
returning what their sinks hold afterwards.  Re-running a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics import schemas
from carousel_analytics.plans.loading import read_landing
from carousel_analytics.sources.ingest import loaded_counts
from carousel_analytics.sources.tables import resumable_root
from carousel_analytics.streaming import events, landing


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """The table ``{tables_dir}/{name}.parquet``, one file or a folder of files, as a stream."""
    # A stream reads folders or patterns; this pattern matches the one path, whichever it is.
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/{name}.parque[t]")


def run_stream_daily_ctr(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running prints, taps and tap rate per day, offer and slot from streams."""
    base = root or resumable_root(spark, "stream_daily_ctr", tables_dir)
    prints = _stream(spark, tables_dir, "prints", schemas.EVENTS)
    taps = _stream(spark, tables_dir, "taps", schemas.EVENTS)
    dest = f"{base}/daily_ctr"
    q = events.write_complete(events.daily_ctr(prints, taps), dest, f"{base}/_checkpoints/daily_ctr")
    q.awaitTermination()
    return spark.read.parquet(dest)


def run_stream_pay_attribution(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pay and same-day tap pairs joined as both streams arrive."""
    base = root or resumable_root(spark, "stream_pay_attribution", tables_dir)
    pays = _stream(spark, tables_dir, "pays", schemas.PAYS)
    taps = _stream(spark, tables_dir, "taps", schemas.EVENTS)
    events.start_pay_attribution(pays, taps, base, f"{base}/_checkpoints/attribution").awaitTermination()
    return events.read_pairs(spark, base)


def run_stream_ingest_events(
    spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None
) -> DataFrame:
    """Landed lines loaded continuously into the source tables."""
    base = root or resumable_root(spark, "stream_ingest", tables_dir)
    _, specs = read_landing(spark, tables_dir)
    lines = _stream(spark, tables_dir, "landing_lines", schemas.LANDING_LINES)
    q = landing.start_landing_ingest(lines, specs, base, env, f"{base}/_checkpoints/{env}")
    q.awaitTermination()
    return loaded_counts(spark, specs, base, env)


def run_stream_late_rows(
    spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None
) -> DataFrame:
    """Landed lines arriving after their day closed (two-day allowance)."""
    base = root or resumable_root(spark, "stream_late_rows", tables_dir)
    _, specs = read_landing(spark, tables_dir)
    lines = _stream(spark, tables_dir, "landing_lines", schemas.LANDING_LINES)
    dest = f"{base}/late_lines"
    q = landing.start_late_line_report(lines, specs, dest, base, env, f"{base}/_checkpoints/late")
    q.awaitTermination()
    return landing.read_late_lines(spark, dest)


# DuckDB statements of the final results, over views prints, taps, pays and landing_lines.
STREAM_DAILY_CTR_SQL = """
WITH e AS (
  SELECT day, event_data.value_prop AS value_prop, event_data.position AS position, 1 AS p, 0 AS t
  FROM prints
  UNION ALL
  SELECT day, event_data.value_prop, event_data.position, 0, 1 FROM taps)
SELECT day, value_prop, position, CAST(sum(p) AS BIGINT) AS n_prints, CAST(sum(t) AS BIGINT) AS n_taps,
       CASE WHEN sum(p) > 0 THEN sum(t) / sum(p) END AS ctr
FROM e WHERE day IS NOT NULL GROUP BY day, value_prop, position
"""

STREAM_PAY_ATTRIBUTION_SQL = """
SELECT y.pay_date, y.user_id, y.value_prop, y.total, t.event_data.position AS tap_position
FROM pays y JOIN taps t
  ON t.user_id = y.user_id AND t.event_data.value_prop = y.value_prop AND t.day = y.pay_date
"""


def _late_rows_sql() -> str:
    from carousel_analytics.plans.loading import _LINES

    return f"""WITH {_LINES}
SELECT file_name, line_no, source, day,
       CAST(datediff('day', day, CAST(landed_at AS DATE)) AS BIGINT) AS lag_days
FROM verdicts
WHERE verdict = 'good' AND day IS NOT NULL AND datediff('day', day, CAST(landed_at AS DATE)) > 2"""


# Landed good lines whose event day closed (two-day allowance) before they arrived.
STREAM_LATE_ROWS_SQL = _late_rows_sql()
