"""Landed source files, one text line per row, and their typed reading.

Landed lines carry ``file_name, line_no, source, landed_at, body``.  ``source_specs``
says how each source is stored: its format (``ndjson`` or ``csv``), header lines,
delimiter, date column and table name.  Lines are classified once per source with the
expressions of ``functions.lines``; the good ones become typed rows, the rest are set aside
with their reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.lines import (
    header_names,
    line_text,
    parse_event_lines,
    parse_pay_lines,
    with_json_value,
)

LINEAGE = ["file_name", "line_no"]


@dataclass(frozen=True)
class SourceSpec:
    source: str
    file_format: str
    partition_column: str
    header_lines: int
    delimiter: str | None
    table_name: str

    @property
    def schema(self):
        return schemas.SOURCE_SCHEMAS[self.source]


def read_specs(specs: DataFrame) -> list[SourceSpec]:
    """The load configuration (one small row per source) as plain values."""
    out = []
    for r in specs.orderBy("source").collect():
        if r.file_format not in ("ndjson", "csv"):
            raise ValueError(f"unsupported format {r.file_format!r} for {r.source}")
        if r.source not in schemas.SOURCE_SCHEMAS:
            raise ValueError(f"no declared schema for source {r.source!r}")
        out.append(
            SourceSpec(r.source, r.file_format, r.partition_column, int(r.header_lines),
                       r.delimiter, r.table_name)
        )
    return out


def file_headers(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """``file_name, header``: the column names on the first line of each CSV file."""
    return lines.where((F.col("source") == spec.source) & (F.col("line_no") == 1)).select(
        "file_name", header_names(line_text("body"), spec.delimiter or ",").alias("header")
    )


def classify(lines: DataFrame, spec: SourceSpec, headers: DataFrame | None = None) -> DataFrame:
    """The source's lines with ``verdict`` and the typed columns of its schema.

    For CSV the first line of each file is its header and binds the columns by name; the
    headers (one short row per file) are joined back to the file's lines.  ``headers``
    adds headers of files whose first line is not in ``lines``.
    """
    own = lines.where(F.col("source") == spec.source)
    base = ["file_name", "line_no", "source", "landed_at", "body"]
    if spec.file_format == "ndjson":
        return parse_event_lines(own.select(*base))
    delim = spec.delimiter or ","
    known = file_headers(own, spec)
    if headers is not None:
        known = known.unionByName(headers.select("file_name", "header")).dropDuplicates(["file_name"])
    with_header = own.select(*base).join(known, "file_name", "left")
    parsed = parse_pay_lines(
        with_header, F.col("line_no") <= F.lit(max(spec.header_lines, 1)), "header", "body", delim
    )
    return parsed.drop("header")


def good_rows(classified: DataFrame, spec: SourceSpec, lineage: bool = False) -> DataFrame:
    """Typed rows of the good lines, in schema order (plus ``file_name, line_no``)."""
    cols = spec.schema.fieldNames() + (LINEAGE if lineage else [])
    return classified.where(F.col("verdict") == "good").select(*cols)


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines that failed, with the reason; headers and blank lines are not failures."""
    return classified.where(~F.col("verdict").isin("good", "header", "blank")).select(
        "source",
        "file_name",
        "line_no",
        F.col("verdict").alias("reason"),
        "body",
        F.to_date("landed_at").alias("landing_day"),
    )


def classify_all(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """``file_name, line_no, source, landed_at, body, verdict`` for every source's lines."""
    out = None
    for spec in specs:
        part = classify(lines, spec).select(
            "file_name", "line_no", "source", "landed_at", "body", "verdict"
        )
        out = part if out is None else out.unionByName(part)
    return out


def validate_landing_lines(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """One verdict per landed line."""
    return classify_all(lines, specs).select("file_name", "line_no", "source", "verdict")


def read_event_lines(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """Typed rows of the good JSON lines of every JSON-lines source, tagged with it."""
    out = None
    for spec in specs:
        if spec.file_format != "ndjson":
            continue
        part = good_rows(classify(lines, spec), spec).select(F.lit(spec.source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def read_csv_lines(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Typed rows of the good lines of a CSV source."""
    return good_rows(classify(lines, spec), spec)


def quarantine_summary(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """Per landed file: lines, good, header, blank and bad lines."""
    v = F.col("verdict")
    return classify_all(lines, specs).groupBy("file_name", "source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(v == "good", 1)).alias("n_good"),
        F.count(F.when(v == "header", 1)).alias("n_header"),
        F.count(F.when(v == "blank", 1)).alias("n_blank"),
        F.count(F.when(~v.isin("good", "header", "blank"), 1)).alias("n_bad"),
    )


def _event_days(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """``file_name, source, landed_at, verdict, day`` with the event date of good lines."""
    out = None
    for spec in specs:
        part = classify(lines, spec).select(
            "file_name", "source", "landed_at", "verdict",
            F.col(spec.partition_column).alias("day"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def landing_file_manifest(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """Per landed file: arrival time and day, line count and the event dates it carries."""
    good_day = F.when(F.col("verdict") == "good", F.col("day"))
    return (
        _event_days(lines, specs)
        .groupBy("file_name", "source")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min(good_day).alias("min_day"),
            F.max(good_day).alias("max_day"),
        )
        .select(
            "file_name", "source", F.col("landed_at").cast("timestamp"),
            F.to_date("landed_at").alias("landing_day"), "n_lines", "min_day", "max_day",
        )
    )


def late_arrivals(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """Per source and landing day: dated good lines, those older than the day before
    landing, and the largest lag in days."""
    rows = (
        _event_days(lines, specs)
        .where((F.col("verdict") == "good") & F.col("day").isNotNull())
        .select("source", F.to_date("landed_at").alias("landing_day"),
                F.datediff(F.to_date("landed_at"), F.col("day")).alias("lag"))
    )
    return rows.groupBy("source", "landing_day").agg(
        F.count(F.lit(1)).alias("n_good"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("n_late"),
        F.max("lag").cast("long").alias("max_lag"),
    )


def schema_drift_report(lines: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """Per source and landing day: JSON lines with fields beyond the schema or without the
    nested record, and CSV files whose header is not in the documented order."""
    out = None
    for spec in specs:
        own = lines.where(F.col("source") == spec.source).select(
            "file_name", "line_no", F.to_date("landed_at").alias("landing_day"), "body"
        )
        if spec.file_format == "ndjson":
            known = F.array(*[F.lit(c) for c in spec.schema.fieldNames()])
            is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
            keys = F.json_object_keys("_text")
            part = with_json_value(own).groupBy("landing_day").agg(
                F.count(F.when(is_object & (F.size(F.array_except(keys, known)) > 0), 1)).alias("n_extra_fields"),
                F.count(F.when(is_object & ~F.array_contains(keys, "event_data"), 1)).alias("n_no_event_data"),
                F.lit(0).cast("long").alias("n_reordered_header"),
            )
        else:
            delim = spec.delimiter or ","
            expected = F.array(*[F.lit(c) for c in schemas.PAYS_HEADER])
            reordered = ~header_names(line_text("body"), delim).eqNullSafe(expected)
            part = own.groupBy("landing_day").agg(
                F.lit(0).cast("long").alias("n_extra_fields"),
                F.lit(0).cast("long").alias("n_no_event_data"),
                F.count(F.when((F.col("line_no") == 1) & reordered, 1)).alias("n_reordered_header"),
            )
        part = part.select(F.lit(spec.source).alias("source"), "landing_day",
                           "n_extra_fields", "n_no_event_data", "n_reordered_header")
        out = part if out is None else out.unionByName(part)
    return out
