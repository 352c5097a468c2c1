"""Jobs over the landed files: validation, typed reading, loads into the environment's
tables (full, incremental and scheduled), and reports on what landed.

Each job reads ``{tables_dir}/landing_lines.parquet`` (the landed files, one row per
line) and ``{tables_dir}/source_specs.parquet`` (how each source is stored).  Tables are
written under the session's shared storage root (see ``sources.tables.storage_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.plans.daily import daily_feature_run
from carousel_analytics.plans.features import CAROUSEL_FEATURES_SQL, features_sql
from carousel_analytics.sources import landing
from carousel_analytics.sources.files import landed_lines_from_sources
from carousel_analytics.sources.ingest import (
    committed_files,
    ingest_sources,
    landed_before,
    landed_from,
    loaded_counts,
    read_loaded,
    store_verdicts,
)
from carousel_analytics.sources.tables import (
    count_by_date,
    product_table_path,
    raw_table_path,
    read_sources,
    resumable_root,
    scan_table,
    storage_root,
    write_day_partitioned,
)
from carousel_analytics.windows import parse_date


def read_landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[landing.SourceSpec]]:
    lines = spark.read.schema(schemas.LANDING_LINES).parquet(f"{tables_dir}/landing_lines.parquet")
    specs = landing.read_specs(spark.read.parquet(f"{tables_dir}/source_specs.parquet"))
    return lines, specs


def _spec(specs: list[landing.SourceSpec], source: str) -> landing.SourceSpec:
    for s in specs:
        if s.source == source:
            return s
    raise KeyError(f"no load configuration for source {source!r}")


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or f"{storage_root(spark)}/{job}"


def run_validate_landing_lines(
    spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None
) -> DataFrame:
    """A verdict per landed line; bad lines are also stored in the quarantine tables."""
    lines, specs = read_landing(spark, tables_dir)
    return store_verdicts(lines, specs, _root(spark, "validate", root), env)


def run_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, good, header, blank and bad lines."""
    return landing.quarantine_summary(*read_landing(spark, tables_dir))


def run_landing_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: arrival, line count and the event dates it carries."""
    return landing.landing_file_manifest(*read_landing(spark, tables_dir))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and landing day: good lines older than the day before landing."""
    return landing.late_arrivals(*read_landing(spark, tables_dir))


def run_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and landing day: extra fields, missing records, reordered headers."""
    return landing.schema_drift_report(*read_landing(spark, tables_dir))


def run_read_pays_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the good lines of the landed pays CSV files."""
    lines, specs = read_landing(spark, tables_dir)
    return landing.read_csv_lines(lines, _spec(specs, "pays"))


def run_read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the good lines of the landed prints and taps JSON lines."""
    return landing.read_event_lines(*read_landing(spark, tables_dir))


def _ingest_one(spark, tables_dir, source, env, root) -> DataFrame:
    lines, specs = read_landing(spark, tables_dir)
    spec = _spec(specs, source)
    base = _root(spark, f"ingest_{source}", root)
    ingest_sources(spark, lines.where(F.col("source") == source), [spec], base, env)
    return read_loaded(spark, spec, base, env)


def run_ingest_prints(spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None) -> DataFrame:
    """Load the landed prints files; return the stored table."""
    return _ingest_one(spark, tables_dir, "prints", env, root)


def run_ingest_taps(spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None) -> DataFrame:
    """Load the landed taps files; return the stored table."""
    return _ingest_one(spark, tables_dir, "taps", env, root)


def run_ingest_pays(spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None) -> DataFrame:
    """Load the landed pays files; return the stored table."""
    return _ingest_one(spark, tables_dir, "pays", env, root)


def run_ingest_sources(
    spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None
) -> DataFrame:
    """Full load of every landed file; returns rows per source and date as stored."""
    lines, specs = read_landing(spark, tables_dir)
    base = _root(spark, "ingest_sources", root)
    ingest_sources(spark, lines, specs, base, env)
    return loaded_counts(spark, specs, base, env)


def run_merge_new_landing_files(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2025-04-01 00:00:00",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Load the files landed before ``cutoff``, then merge the later ones incrementally;
    returns rows per source and date as stored after the merge."""
    t = dt.datetime.fromisoformat(cutoff)
    lines, specs = read_landing(spark, tables_dir)
    base = _root(spark, "merge", root)
    ingest_sources(spark, landed_before(lines, t), specs, base, env)
    ingest_sources(spark, landed_from(lines, t), specs, base, env, incremental=True)
    return loaded_counts(spark, specs, base, env)


def run_end_to_end_daily(
    spark: SparkSession,
    tables_dir: str,
    pivot: str = "2025-04-01",
    run_time: str = "04:00:00",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """One scheduled day: load the files landed by the run time, check readiness, build
    and store the pivot's features, and return the stored rows.

    Only files that no earlier run loaded are read.  If the tables already hold files that landed
    later, as when an earlier day is run again, they are loaded anew without those.
    """
    p = parse_date(pivot)
    cutoff = dt.datetime.combine(p, dt.time.fromisoformat(run_time))
    lines, specs = read_landing(spark, tables_dir)
    base = root or resumable_root(spark, "end_to_end", tables_dir)
    only_new = landed_from(committed_files(spark, base, env), cutoff).isEmpty()
    ingest_sources(spark, landed_before(lines, cutoff), specs, base, env, incremental=only_new)
    return features_of_environment(spark, specs, p, base, env)


def features_of_environment(
    spark: SparkSession, specs: list[landing.SourceSpec], pivot: str | dt.date, root: str, env: str
) -> DataFrame:
    """Build the pivot's features from the environment's loaded tables, store them in its product
    table and return them as stored."""
    sources = {s.source: read_loaded(spark, s, root, env) for s in specs}
    return daily_feature_run(spark, sources, pivot, product_table_path(root, env, "carousel_features"))


def run_files_to_features(
    spark: SparkSession,
    tables_dir: str,
    files_dir: str = "",
    pivot: str = "2025-04-15",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """From CSV and JSON-lines files to stored features.

    The files of each source lie in ``{files_dir}/{source}``, at any depth; ``source_specs.parquet``
    in ``tables_dir`` says how they are written.  ``files_dir`` is ``tables_dir`` if not given.
    """
    p = parse_date(pivot)
    specs = landing.read_specs(spark.read.parquet(f"{tables_dir}/source_specs.parquet"))
    lines = landed_lines_from_sources(spark, {s.source: f"{files_dir or tables_dir}/{s.source}" for s in specs})
    base = _root(spark, "files_to_features", root)
    ingest_sources(spark, lines, specs, base, env)
    return features_of_environment(spark, specs, p, base, env)


def run_partition_by_day(
    spark: SparkSession, tables_dir: str, env: str = "dev", root: str | None = None
) -> DataFrame:
    """Store all prints partitioned by day and report the rows of each stored partition."""
    (prints,) = read_sources(spark, tables_dir, "prints")
    dest = raw_table_path(_root(spark, "partition_by_day", root), env, "prints")
    write_day_partitioned(prints, dest, "day")
    return count_by_date(scan_table(spark, dest, schemas.EVENTS), "day", "prints").select("day", "n_rows")


def run_scan_day_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-04",
    end: str = "2025-04-01",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Store taps partitioned by day, then read back only the partitions of ``[start, end)``."""
    (taps,) = read_sources(spark, tables_dir, "taps")
    dest = raw_table_path(_root(spark, "scan_day_range", root), env, "taps")
    write_day_partitioned(taps, dest, "day")
    return scan_table(spark, dest, schemas.EVENTS, "day", parse_date(start), parse_date(end))


# DuckDB statements over the views landing_lines, prints and taps.  _LINES classifies every
# landed line independently of the Spark expressions: JSON through DuckDB's JSON
# functions, CSV through a regular expression for four standard-quoted fields.
_F = r'("(?:[^"]|"")*"|[^,"]*)'
_CSV4 = "^" + ",".join([_F] * 4) + "$"

_LINES = r"""
l AS (
  SELECT file_name, line_no, source, landed_at, body,
         regexp_replace(body, '\r$', '') AS text FROM landing_lines),
j AS (
  SELECT *, CASE WHEN json_valid(text) THEN json_type(text) END AS kind FROM l
  WHERE source IN ('prints', 'taps')),
jt AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' THEN json_type(text, '$.user_id') END AS t_user,
    CASE WHEN kind = 'OBJECT' THEN json_type(text, '$.day') END AS t_day,
    CASE WHEN kind = 'OBJECT' THEN json_type(text, '$.event_data') END AS t_event,
    CASE WHEN kind = 'OBJECT' THEN json_type(text, '$.event_data.position') END AS t_pos,
    CASE WHEN kind = 'OBJECT' THEN json_type(text, '$.event_data.value_prop') END AS t_offer,
    CASE WHEN kind = 'OBJECT' THEN json_extract_string(text, '$.day') END AS day_text
  FROM j),
jv AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(text, '\s*') THEN 'blank'
      WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
      WHEN NOT (coalesce(t_user, 'NULL') = 'NULL'
                OR (t_user IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(json_extract(text, '$.user_id') AS BIGINT) IS NOT NULL))
        OR coalesce(t_day, 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(t_event, 'NULL') NOT IN ('NULL', 'OBJECT')
        OR NOT (coalesce(t_pos, 'NULL') = 'NULL'
                OR (t_pos IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(json_extract(text, '$.event_data.position') AS BIGINT) IS NOT NULL))
        OR coalesce(t_offer, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_type'
      WHEN t_day = 'VARCHAR' AND NOT (regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}')
           AND try_strptime(day_text, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
      ELSE 'good' END AS verdict
  FROM jt),
events AS (
  SELECT file_name, line_no, source, landed_at, verdict,
    CASE WHEN verdict = 'good' THEN CAST(json_extract(text, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN verdict = 'good' AND t_event = 'OBJECT' THEN
      {'position': CAST(json_extract(text, '$.event_data.position') AS BIGINT),
       'value_prop': json_extract_string(text, '$.event_data.value_prop')} END AS event_data,
    CASE WHEN verdict = 'good' THEN CAST(strptime(day_text, '%Y-%m-%d') AS DATE) END AS day
  FROM jv),
h AS (
  SELECT file_name, list_transform(string_split(text, ','), lambda x: trim(x)) AS header
  FROM l WHERE source = 'pays' AND line_no = 1),
c AS (
  SELECT l.*, h.header,
    regexp_full_match(l.text, '__CSV4__') AS matched,
    [regexp_extract(l.text, '__CSV4__', 1), regexp_extract(l.text, '__CSV4__', 2),
     regexp_extract(l.text, '__CSV4__', 3), regexp_extract(l.text, '__CSV4__', 4)] AS raw
  FROM l LEFT JOIN h USING (file_name) WHERE l.source = 'pays'),
cf AS (
  SELECT *,
    list_transform(raw, lambda f: CASE WHEN starts_with(f, '"')
      THEN replace(regexp_extract(f, '^"(.*)"$', 1), '""', '"') ELSE f END) AS vals,
    len(header) = 4 AND list_sort(header) = ['pay_date', 'total', 'user_id', 'value_prop']
      AS header_ok
  FROM c),
cb AS (
  SELECT *,
    CASE WHEN header_ok THEN vals[list_position(header, 'pay_date')] END AS d_text,
    CASE WHEN header_ok THEN vals[list_position(header, 'total')] END AS a_text,
    CASE WHEN header_ok THEN vals[list_position(header, 'user_id')] END AS u_text,
    CASE WHEN header_ok THEN vals[list_position(header, 'value_prop')] END AS o_text
  FROM cf),
cv AS (
  SELECT *,
    CASE
      WHEN line_no = 1 THEN 'header'
      WHEN regexp_full_match(text, '\s*') THEN 'blank'
      WHEN NOT matched OR NOT coalesce(header_ok, false) THEN 'bad_field_count'
      WHEN NOT regexp_full_match(u_text, '[+-]?\d{1,19}') OR TRY_CAST(u_text AS BIGINT) IS NULL
        THEN 'bad_type'
      WHEN d_text <> '' AND NOT (regexp_full_match(d_text, '\d{4}-\d{2}-\d{2}')
           AND try_strptime(d_text, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
      WHEN a_text <> '' AND NOT regexp_full_match(a_text, '[+-]?\d{1,16}(\.\d{1,2})?')
        THEN 'bad_amount'
      ELSE 'good' END AS verdict
  FROM cb),
pays_lines AS (
  SELECT file_name, line_no, source, landed_at, verdict,
    CASE WHEN verdict = 'good' AND d_text <> '' THEN CAST(strptime(d_text, '%Y-%m-%d') AS DATE) END AS pay_date,
    CASE WHEN verdict = 'good' AND a_text <> '' THEN CAST(a_text AS DECIMAL(18, 2)) END AS total,
    CASE WHEN verdict = 'good' THEN CAST(u_text AS BIGINT) END AS user_id,
    CASE WHEN verdict = 'good' AND o_text <> '' THEN o_text END AS value_prop
  FROM cv),
verdicts AS (
  SELECT file_name, line_no, source, landed_at, verdict, day FROM events
  UNION ALL SELECT file_name, line_no, source, landed_at, verdict, pay_date FROM pays_lines)
""".replace("__CSV4__", _CSV4)

VALIDATE_LANDING_LINES_SQL = f"WITH {_LINES} SELECT file_name, line_no, source, verdict FROM verdicts"

READ_PAYS_CSV_SQL = f"""WITH {_LINES}
SELECT pay_date, total, user_id, value_prop FROM pays_lines WHERE verdict = 'good'"""

READ_EVENT_LINES_SQL = f"""WITH {_LINES}
SELECT source, user_id, event_data, day FROM events WHERE verdict = 'good'"""

INGEST_PRINTS_SQL = f"""WITH {_LINES}
SELECT user_id, event_data, day FROM events WHERE verdict = 'good' AND source = 'prints'"""

INGEST_TAPS_SQL = f"""WITH {_LINES}
SELECT user_id, event_data, day FROM events WHERE verdict = 'good' AND source = 'taps'"""

INGEST_PAYS_SQL = READ_PAYS_CSV_SQL

INGEST_SOURCES_SQL = f"""WITH {_LINES}
SELECT source, day, count(*) AS n_rows FROM verdicts WHERE verdict = 'good' GROUP BY source, day"""

QUARANTINE_SUMMARY_SQL = f"""WITH {_LINES}
SELECT file_name, source, count(*) AS n_lines,
       count(*) FILTER (WHERE verdict = 'good') AS n_good,
       count(*) FILTER (WHERE verdict = 'header') AS n_header,
       count(*) FILTER (WHERE verdict = 'blank') AS n_blank,
       count(*) FILTER (WHERE verdict NOT IN ('good', 'header', 'blank')) AS n_bad
FROM verdicts GROUP BY file_name, source"""

LANDING_FILE_MANIFEST_SQL = f"""WITH {_LINES}
SELECT file_name, source, min(landed_at) AS landed_at, CAST(min(landed_at) AS DATE) AS landing_day,
       count(*) AS n_lines,
       min(day) FILTER (WHERE verdict = 'good') AS min_day,
       max(day) FILTER (WHERE verdict = 'good') AS max_day
FROM verdicts GROUP BY file_name, source"""

LATE_ARRIVALS_SQL = f"""WITH {_LINES}
SELECT source, CAST(landed_at AS DATE) AS landing_day, count(*) AS n_good,
       count(*) FILTER (WHERE datediff('day', day, CAST(landed_at AS DATE)) > 1) AS n_late,
       max(datediff('day', day, CAST(landed_at AS DATE))) AS max_lag
FROM verdicts WHERE verdict = 'good' AND day IS NOT NULL GROUP BY ALL"""

SCHEMA_DRIFT_REPORT_SQL = f"""WITH {_LINES},
keys AS (
  SELECT source, CAST(landed_at AS DATE) AS landing_day,
         CASE WHEN kind = 'OBJECT' THEN json_keys(text) END AS k
  FROM j),
js AS (
  SELECT source, landing_day,
         count(*) FILTER (WHERE len(list_filter(k, lambda x: x NOT IN ('day', 'event_data', 'user_id'))) > 0)
           AS n_extra_fields,
         count(*) FILTER (WHERE k IS NOT NULL AND NOT list_contains(k, 'event_data')) AS n_no_event_data,
         CAST(0 AS BIGINT) AS n_reordered_header
  FROM keys GROUP BY ALL),
cs AS (
  SELECT 'pays' AS source, CAST(landed_at AS DATE) AS landing_day,
         CAST(0 AS BIGINT) AS n_extra_fields, CAST(0 AS BIGINT) AS n_no_event_data,
         count(*) FILTER (WHERE line_no = 1 AND list_transform(string_split(text, ','), lambda x: trim(x))
                          <> ['pay_date', 'total', 'user_id', 'value_prop']) AS n_reordered_header
  FROM l WHERE source = 'pays' GROUP BY ALL)
SELECT * FROM js UNION ALL SELECT * FROM cs"""

# Feature rows over the good lines of the landed files; placeholder landed: a condition on the files.
_FEATURES_OF_LINES = f"""WITH {_LINES},
prints AS (SELECT user_id, event_data, day FROM events
           WHERE verdict = 'good' AND source = 'prints' AND <landed>),
taps AS (SELECT user_id, event_data, day FROM events
         WHERE verdict = 'good' AND source = 'taps' AND <landed>),
pays AS (SELECT pay_date, total, user_id, value_prop FROM pays_lines
         WHERE verdict = 'good' AND <landed>),
"""

# Feature rows for pivot 2025-04-01 over the files landed before 2025-04-01 04:00.
END_TO_END_DAILY_SQL = _FEATURES_OF_LINES.replace(
    "<landed>", "landed_at < TIMESTAMP '2025-04-01 04:00:00'"
) + CAROUSEL_FEATURES_SQL.lstrip().removeprefix("WITH ")

# The good lines of all landed files as prints, taps and pays; a feature statement without its WITH follows.
FEATURES_OF_LANDED_LINES_SQL = _FEATURES_OF_LINES.replace("<landed>", "true")

# Feature rows for pivot 2025-04-15 over all landed files.
FILES_TO_FEATURES_SQL = FEATURES_OF_LANDED_LINES_SQL + features_sql(
    "2025-04-15"
).lstrip().removeprefix("WITH ")

PARTITION_BY_DAY_SQL = "SELECT day, count(*) AS n_rows FROM prints GROUP BY day"

SCAN_DAY_RANGE_SQL = """
SELECT user_id, event_data, day FROM taps
WHERE day >= DATE '2025-03-04' AND day < DATE '2025-04-01'
"""
