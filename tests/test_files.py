"""Landed files on disk: reading, loading, re-runs, environments and bad input.

All rows are made up for the test (the golden case of tests/test_golden.py, written out as
the landed CSV and JSON-lines files).
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from carousel_analytics.plans.features import carousel_features
from carousel_analytics.sources import files, landing
from carousel_analytics.sources.ingest import ingest_sources, read_loaded, read_quarantine
from carousel_analytics.sources.tables import raw_table_path
from tests.test_golden import PAYS, PRINTS, TAPS, _sort, expected_rows

SPECS = [
    landing.SourceSpec("pays", "csv", "pay_date", 1, ",", "pays"),
    landing.SourceSpec("prints", "ndjson", "day", 0, None, "prints"),
    landing.SourceSpec("taps", "ndjson", "day", 0, None, "taps"),
]


def _event_lines(text, null_struct_user=7):
    out, seen = [], False
    for line in text.splitlines():
        u, vp, pos, day = line.split(",")
        rec = {"day": day or None, "user_id": int(u)}
        if int(u) == null_struct_user and vp == "" and pos == "" and not seen:
            seen = True
            rec["event_data"] = None
        else:
            rec["event_data"] = {"position": int(pos) if pos else None, "value_prop": vp or None}
        out.append(json.dumps(rec))
    return "\n".join(out) + "\n"


def _write_sources(folder, pays_header="pay_date,total,user_id,value_prop", pays_text=PAYS, extra_prints=""):
    src = folder / "sources"
    for name in ("prints", "taps", "pays"):
        (src / name).mkdir(parents=True, exist_ok=True)
    (src / "prints" / "part-0.jsonl").write_text(_event_lines(PRINTS) + extra_prints)
    (src / "taps" / "part-0.jsonl").write_text(_event_lines(TAPS))
    (src / "pays" / "part-0.csv").write_text(pays_header + "\n" + pays_text + "\n")
    return {n: str(src / n) for n in ("prints", "taps", "pays")}


def _features_from_tables(spark, root, env):
    t = {s.source: read_loaded(spark, s, root, env) for s in SPECS}
    return carousel_features(t["prints"], t["taps"], t["pays"], "2020-12-01")


def test_files_to_tables_to_features(spark, tmp_path):
    paths = _write_sources(tmp_path)
    lines = files.landed_lines_from_sources(spark, paths)
    root = str(tmp_path / "wh")
    ingest_sources(spark, lines, SPECS, root, "dev")
    got = [tuple(r) for r in _features_from_tables(spark, root, "dev").collect()]
    assert _sort(got) == _sort(expected_rows())
    days = [p.name for p in (tmp_path / "wh" / "dev" / "raw" / "prints").glob("version=*/day=*")]
    assert "day=__HIVE_DEFAULT_PARTITION__" in days
    assert len(days) == len({l.split(",")[3] for l in PRINTS.splitlines()})


def test_rerun_leaves_tables_unchanged_and_envs_are_isolated(spark, tmp_path):
    paths = _write_sources(tmp_path)
    lines = files.landed_lines_from_sources(spark, paths)
    root = str(tmp_path / "wh")
    ingest_sources(spark, lines, SPECS, root, "dev")
    first = sorted(map(tuple, read_loaded(spark, SPECS[1], root, "dev").collect()), key=repr)
    ingest_sources(spark, lines, SPECS, root, "dev")
    again = sorted(map(tuple, read_loaded(spark, SPECS[1], root, "dev").collect()), key=repr)
    assert first == again
    other = files.landed_lines_from_sources(spark, {"prints": paths["prints"]}).where(F.col("line_no") <= 3)
    ingest_sources(spark, other, [SPECS[1]], root, "uat")
    assert read_loaded(spark, SPECS[1], root, "uat").count() == 3
    assert read_loaded(spark, SPECS[1], root, "dev").count() == len(first)


def test_csv_header_binds_by_name(spark, tmp_path):
    reordered = "\n".join(
        ",".join([u, d, vp, t]) for d, t, u, vp in (l.split(",") for l in PAYS.splitlines())
    )
    paths = _write_sources(tmp_path, "user_id,pay_date,value_prop,total", reordered)
    got = files.read_csv(spark, paths["pays"]).collect()
    want = files.read_csv(spark, _write_sources(tmp_path / "plain")["pays"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_bad_lines_are_quarantined_with_reasons(spark, tmp_path):
    # Made-up broken lines: truncated JSON, an impossible date, a number given as text,
    # and an extra field that must simply be ignored.
    extra = "\n".join([
        '{"day": "2020-11-24", "event_data": {"position": 0',
        '{"day": "2020-02-30", "event_data": null, "user_id": 5}',
        '{"day": "2020-11-24", "event_data": null, "user_id": "5"}',
        '{"day": "2020-11-25", "user_id": 42, "app": "ios"}',
        "",
    ]) + "\n"
    bad_pays = PAYS + "\n2020-11-10,n/a,2,a\n2020-11-10,\"7,50\",2,a\n2020-11-10,1.005,2,a\n2020-11-10,1.00,2"
    paths = _write_sources(tmp_path, pays_text=bad_pays, extra_prints=extra)
    root = str(tmp_path / "wh")
    ingest_sources(spark, files.landed_lines_from_sources(spark, paths), SPECS, root, "dev")
    reasons = sorted(r.reason for r in read_quarantine(spark, root, "dev", "prints").collect())
    assert reasons == ["bad_date", "bad_json", "bad_type"]
    pay_reasons = sorted(r.reason for r in read_quarantine(spark, root, "dev", "pays").collect())
    assert pay_reasons == ["bad_amount", "bad_amount", "bad_amount", "bad_field_count"]
    prints = read_loaded(spark, SPECS[1], root, "dev")
    extra_row = prints.where(F.col("user_id") == 42).collect()
    assert len(extra_row) == 1 and extra_row[0].event_data is None
    assert extra_row[0].day == dt.date(2020, 11, 25)


def test_quarantine_keeps_file_and_line(spark, tmp_path):
    paths = _write_sources(tmp_path, extra_prints="not json\n")
    lines = files.landed_lines_from_sources(spark, paths)
    root = str(tmp_path / "wh")
    ingest_sources(spark, lines, SPECS, root, "dev")
    (row,) = read_quarantine(spark, root, "dev", "prints").collect()
    assert row.line_no == len(PRINTS.splitlines()) + 1
    assert row.file_name.endswith("part-0.jsonl")
    assert raw_table_path(root, "dev", "prints").endswith("/dev/raw/prints")


def test_unknown_header_sets_aside_every_line(spark, tmp_path):
    paths = _write_sources(tmp_path, pays_header="date,amount,user,offer")
    lines = files.landed_lines_from_files(spark, paths["pays"], "pays")
    verdicts = landing.validate_landing_lines(lines, [SPECS[0]]).collect()
    kinds = sorted({r.verdict for r in verdicts})
    assert kinds == ["bad_field_count", "header"]


def test_quoted_headers_and_any_quoted_text_are_read(spark):
    # Made-up offers with characters that other tools take for line ends.
    offers = ["a,b", 'say "x"', "cr\rin", "nel\x85in", "ls in", "plain"]
    quoted = ['"' + o.replace('"', '""') + '"' for o in offers]
    texts = ['"pay_date","total", user_id ,"value_prop"', *[f'2020-11-10,"1.00",2,{q}' for q in quoted]]
    rows = [("p.csv", i, "pays", dt.datetime(2020, 11, 11), t) for i, t in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, source string, landed_at timestamp_ntz, body string")
    assert sorted(r.value_prop for r in landing.read_csv_lines(lines, SPECS[0]).collect()) == sorted(offers)
    (report,) = landing.schema_drift_report(lines, SPECS[:1]).collect()
    assert report.n_reordered_header == 0


def test_only_lines_that_are_one_object_count_as_drifted(spark):
    # Made-up lines; the last two hold more than one value.
    texts = ['{"app": 1}', '{"event_data": null, "day": null}', '{"app": 1} tail', '{"app": 1}{"app": 1}']
    rows = [("p.jsonl", i, "prints", dt.datetime(2020, 11, 11), t) for i, t in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, source string, landed_at timestamp_ntz, body string")
    (report,) = landing.schema_drift_report(lines, SPECS[1:2]).collect()
    assert (report.n_extra_fields, report.n_no_event_data) == (1, 1)
