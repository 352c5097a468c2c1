"""Parsing and validation of landed text lines, as Spark column expressions.

JSON lines are parsed with Spark's variant JSON parser (``try_parse_json``), whose value
types are then checked field by field; CSV lines are split by a regular expression that
follows standard CSV quoting.  Everything runs inside the JVM in whole-stage code
generation; no Python touches a line.

Verdicts: ``good``, ``header``, ``blank``, ``bad_json`` (not one JSON object),
``bad_type`` (a value of the wrong type), ``bad_date``, ``bad_amount`` and
``bad_field_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carousel_analytics import schemas

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
INTEGER = r"^[+-]?\d{1,19}$"
# At most two decimal places and at most 16 integer digits, so the value fits decimal(18,2).
AMOUNT = r"^[+-]?\d{1,16}(\.\d{1,2})?$"


def line_text(body: str | Column = "body") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(c, r"\r$", "")


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated exactly once per row.

    The columns come out of a generator (``inline`` of a one-element array of structs).
    The optimizer does not substitute generator output into later filters or collapse it
    into later projections, so an expensive expression such as a JSON parse or a line
    verdict is not re-derived wherever a later filter or column refers to it.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def strict_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` string as a date; NULL unless it is a real calendar date."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


# ---------------------------------------------------------------------------------------
# JSON lines (prints, taps)


def _vtype(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` (NULL when absent, ``VOID`` for null)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _null_or(t: Column, *kinds: str) -> Column:
    return t.isNull() | t.isin("VOID", *kinds)


def with_json_value(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` plus the line's text ``_text`` and ``_v``, the JSON value that it is; NULL unless it is exactly
    one."""
    text = line_text(body)
    # The parser stops after the first value.  In a list that ends with the text's own hash, any
    # text behind the value moves or breaks the second element.
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = computed_once(df, _text=text, _list=listed, _mark=mark)
    alone = F.try_variant_get("_list", "$[1]", "bigint") == F.col("_mark")
    return computed_once(parsed, _v=F.when(alone, F.try_variant_get("_list", "$[0]", "variant"))).drop("_list", "_mark")


def parse_event_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` plus ``verdict, user_id, event_data, day`` for JSON lines of prints or taps.

    A line is good when it is one JSON object whose ``day`` is a ``yyyy-mm-dd`` date or
    null, ``user_id`` an integer or null, and ``event_data`` absent, null or an object with
    an integer-or-null ``position`` and a string-or-null ``value_prop``.  Other fields are
    ignored; key order and surrounding white space do not matter.  Typed fields are NULL
    unless the line is good.

    The work is staged in separate projections (parse, then type checks, then verdict,
    then typed values) so that each JSON text is parsed once per line; a single nested
    expression would repeat the parse for every field that refers to it.
    """
    keep = df.columns
    parsed = with_json_value(df, body)
    v = F.col("_v")
    typed = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_kind"),
        _vtype(v, "$.user_id").alias("_t_user"),
        _vtype(v, "$.day").alias("_t_day"),
        _vtype(v, "$.event_data").alias("_t_event"),
        _vtype(v, "$.event_data.position").alias("_t_pos"),
        _vtype(v, "$.event_data.value_prop").alias("_t_offer"),
        strict_date(F.try_variant_get(v, "$.day", "string")).alias("_day"),
    )
    t_user, t_day, t_event = F.col("_t_user"), F.col("_t_day"), F.col("_t_event")
    types_ok = (
        _null_or(t_user, "BIGINT")
        & _null_or(t_day, "STRING")
        & (_null_or(t_event) | t_event.startswith("OBJECT"))
        & _null_or(F.col("_t_pos"), "BIGINT")
        & _null_or(F.col("_t_offer"), "STRING")
    )
    verdict = (
        F.when(is_blank(F.col("_text")), F.lit("blank"))
        .when(v.isNull() | ~F.col("_kind").startswith("OBJECT"), F.lit("bad_json"))
        .when(~types_ok, F.lit("bad_type"))
        .when((t_day == "STRING") & F.col("_day").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("good"))
    )
    judged = computed_once(typed, verdict=verdict)
    good = F.col("verdict") == "good"
    event_data = F.when(
        good & t_event.startswith("OBJECT"),
        F.struct(
            F.try_variant_get(v, "$.event_data.position", "bigint").alias("position"),
            F.try_variant_get(v, "$.event_data.value_prop", "string").alias("value_prop"),
        ),
    )
    return judged.select(
        *keep,
        "verdict",
        F.when(good, F.try_variant_get(v, "$.user_id", "bigint")).alias("user_id"),
        event_data.cast(schemas.EVENT_DATA).alias("event_data"),
        F.when(good, F.col("_day")).alias("day"),
    )


# ---------------------------------------------------------------------------------------
# CSV lines (pays)


def _csv_field(delimiter: str) -> str:
    d = "\\" + delimiter if delimiter in "\\^-[]" else delimiter
    return f'"(?:[^"]++|"")*+"|[^{d}"]*+'


def csv_fields_pattern(n_fields: int, delimiter: str = ",") -> str:
    """Java regex matching a line of exactly ``n_fields`` CSV fields, one group each."""
    field = f"({_csv_field(delimiter)})"
    sep = "\\Q" + delimiter + "\\E"
    return "^" + sep.join([field] * n_fields) + "$"


def unquote(field: Column) -> Column:
    """A CSV field's value: outer quotes removed and doubled quotes undone."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def header_names(text: Column, delimiter: str = ",") -> Column:
    """Column names of a header line, trimmed; NULL if its quoting is broken.  Quoted like any other line."""
    field, sep = f"(?:{_csv_field(delimiter)})", "\\Q" + delimiter + "\\E"
    parts = F.regexp_extract_all(text, F.lit(f"(?:^|{sep})({field})"), 1)
    return F.when(text.rlike(f"^{field}(?:{sep}{field})*$"), F.transform(parts, lambda x: F.trim(unquote(x))))


def valid_header(names: Column, expected: list[str]) -> Column:
    """True when the header names exactly the expected columns, in any order."""
    return (F.size(names) == len(expected)) & (
        F.array_sort(names) == F.array_sort(F.array(*[F.lit(c) for c in expected]))
    )


def parse_pay_lines(
    df: DataFrame,
    is_header: Column,
    header: str = "header",
    body: str = "body",
    delimiter: str = ",",
) -> DataFrame:
    """``df`` plus ``verdict, pay_date, total, user_id, value_prop`` for pays CSV lines.

    ``header`` names a column holding the file's header names (an array); columns are
    bound by name, not by position.  A data line is good when it has exactly four fields:
    a ``yyyy-mm-dd`` date or empty, a decimal with at most two places or empty, an
    integer, and any text (empty means NULL).  Staged like ``parse_event_lines``.
    """
    cols = schemas.PAYS_HEADER
    keep = df.columns
    pattern = csv_fields_pattern(len(cols), delimiter)
    text = line_text(body)
    staged = computed_once(df, _text=text, _is_header=is_header)
    split = computed_once(
        staged,
        _matched=F.col("_text").rlike(pattern),
        _fields=F.array(
            *[unquote(F.regexp_extract(F.col("_text"), pattern, i + 1)) for i in range(len(cols))]
        ),
    )
    h = F.col(header)
    split = split.select("*", F.coalesce(valid_header(h, cols), F.lit(False)).alias("_header_ok"))

    def field(name: str) -> Column:
        # Bound only under a valid header, so the position is never 0 or missing.
        pos = F.array_position(h, F.lit(name)).cast("int")
        return F.when(F.col("_header_ok"), F.element_at(F.col("_fields"), pos))

    bound = split.select(
        "*",
        field("pay_date").alias("_d"),
        field("total").alias("_a"),
        field("user_id").alias("_u"),
        field("value_prop").alias("_o"),
    )
    typed = bound.select(
        "*",
        strict_date(F.col("_d")).alias("_pay_date"),
        F.when(F.col("_a").rlike(AMOUNT), F.col("_a").try_cast(schemas.PAYS["total"].dataType)).alias("_total"),
        F.when(F.col("_u").rlike(INTEGER), F.col("_u").try_cast("bigint")).alias("_user"),
    )
    verdict = (
        F.when(F.col("_is_header"), F.lit("header"))
        .when(is_blank(F.col("_text")), F.lit("blank"))
        .when(~F.col("_matched") | ~F.col("_header_ok"), F.lit("bad_field_count"))
        .when(F.col("_user").isNull(), F.lit("bad_type"))
        .when((F.col("_d") != "") & F.col("_pay_date").isNull(), F.lit("bad_date"))
        .when((F.col("_a") != "") & F.col("_total").isNull(), F.lit("bad_amount"))
        .otherwise(F.lit("good"))
    )
    judged = computed_once(typed, verdict=verdict)
    good = F.col("verdict") == "good"
    return judged.select(
        *keep,
        "verdict",
        F.when(good, F.col("_pay_date")).alias("pay_date"),
        F.when(good, F.col("_total")).alias("total"),
        F.when(good, F.col("_user")).alias("user_id"),
        F.when(good & (F.col("_o") != ""), F.col("_o")).alias("value_prop"),
    )
