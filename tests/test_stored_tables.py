"""What happens to stored tables later: late rows, files delivered again, erased users, SQL results.

All rows are made up for the tests.
"""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from carousel_analytics import schemas
from carousel_analytics.plans import product_sql, refresh
from carousel_analytics.sources.erasure import erase_users
from carousel_analytics.sources.ingest import (
    ingest_sources,
    load_log,
    loaded_table,
    read_loaded,
    read_quarantine,
    reload_files,
)
from carousel_analytics.sources.landing import SourceSpec
from carousel_analytics.sources.tables import store_table
from carousel_analytics.sources.versions import StoredTable, last_commit, read_table
from tests.helpers import assert_same_rows, duck, normalize_rows, spark_rows

SPECS = [
    SourceSpec("pays", "csv", "pay_date", 1, ",", "pays"),
    SourceSpec("prints", "ndjson", "day", 0, None, "prints"),
    SourceSpec("taps", "ndjson", "day", 0, None, "taps"),
]
LANDED = dt.datetime(2025, 4, 20, 2)


def event(user, day, offer="a", position=0):
    day = f'"{day}"' if day else "null"
    return f'{{"user_id": {user}, "day": {day}, "event_data": {{"value_prop": "{offer}", "position": {position}}}}}'


def landed(spark, files):
    rows = [(name, i, name.split("/")[0], LANDED, t) for name, texts in files.items() for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


FILES = {
    "prints/1": [event(u, f"2025-04-{d:02}") for u in (1, 2) for d in range(1, 20)] + [event(7, None), "broken"],
    "taps/1": [event(1, "2025-04-08"), event(2, "2025-04-15"), event(1, "2025-04-15")],
    "pays/1": ["pay_date,total,user_id,value_prop", "2025-04-08,5.00,1,a", "2025-04-15,x,1,a"],
}


def rows_of(df):
    return normalize_rows(spark_rows(df))


def loaded(spark, root):
    return {s.source: rows_of(read_loaded(spark, s, root, "dev")) for s in SPECS}


def data_files(path):
    return {p for p in Path(path).rglob("*.parquet")}


# --- late rows


def test_refreshed_pivots_match_sql(spark, sf01, tmp_path):
    df = refresh.run_refresh_stale_pivots(spark, sf01, root=str(tmp_path))
    assert_same_rows(df, duck(sf01), refresh.REFRESH_STALE_PIVOTS_SQL)


# --- files delivered again


def test_changed_files_replace_their_rows_and_others_are_skipped(spark, tmp_path):
    root, fresh = str(tmp_path / "a"), str(tmp_path / "b")
    ingest_sources(spark, landed(spark, FILES), SPECS, root, "dev")
    untouched = data_files(f"{root}/dev/raw/taps")
    # One file loses its row without a date, its broken line and a day, and gains another day and a broken line.
    again = FILES | {"prints/1": FILES["prints/1"][1:-2] + [event(9, "2025-05-01"), "", "more", "broken"]}
    assert reload_files(spark, landed(spark, again), SPECS, root, "dev") == 1
    ingest_sources(spark, landed(spark, again), SPECS, fresh, "dev")
    assert loaded(spark, root) == loaded(spark, fresh)
    for source in ("prints", "pays"):
        assert rows_of(read_quarantine(spark, root, "dev", source)) == rows_of(read_quarantine(spark, fresh, "dev", source))
    assert data_files(f"{root}/dev/raw/taps") == untouched
    commits = last_commit(spark, load_log(root, "dev"))
    assert reload_files(spark, landed(spark, again), SPECS, root, "dev") == 0
    assert last_commit(spark, load_log(root, "dev")) == commits


def test_a_new_file_is_loaded_beside_the_others(spark, tmp_path):
    root, fresh = str(tmp_path / "a"), str(tmp_path / "b")
    more = FILES | {"taps/2": [event(3, "2025-04-08"), event(3, None)]}
    assert reload_files(spark, landed(spark, FILES), SPECS, root, "dev") == 3
    assert reload_files(spark, landed(spark, more), SPECS, root, "dev") == 1
    ingest_sources(spark, landed(spark, more), SPECS, fresh, "dev")
    assert loaded(spark, root) == loaded(spark, fresh)


# --- erased users


def test_erased_users_are_gone_once_the_folders_are(spark, tmp_path):
    root = str(tmp_path)
    ingest_sources(spark, landed(spark, FILES), SPECS, root, "dev")
    reload_files(spark, landed(spark, FILES | {"prints/2": [event(1, "2025-04-03"), event("null", "2025-04-03")]}), SPECS, root, "dev")
    tables = [loaded_table(s, root, "dev") for s in SPECS]
    before = loaded(spark, root)
    users = spark.createDataFrame([(1,), (1,), (7,), (None,), (99,)], "user_id long")
    folders = erase_users(spark, tables, users)
    commits = last_commit(spark, load_log(root, "dev"))
    assert erase_users(spark, tables, users) == folders  # as after a stop: nothing is written, the folders are named again
    assert last_commit(spark, load_log(root, "dev")) == commits
    user = {s.source: s.schema.fieldNames().index("user_id") for s in SPECS}
    assert loaded(spark, root) == {n: [r for r in rows if r[user[n]] not in (1, 7)] for n, rows in before.items()}
    for folder in folders:
        shutil.rmtree(folder)
    for table in tables:
        for file in data_files(table.path):
            assert spark.read.parquet(str(file)).where("user_id IN (1, 7)").isEmpty()
    assert loaded(spark, root) == {n: [r for r in rows if r[user[n]] not in (1, 7)] for n, rows in before.items()}


def test_partitions_without_a_date_can_be_replaced(spark, tmp_path):
    table = StoredTable(str(tmp_path), f"{tmp_path}/_commits", schemas.PAYS, "pay_date")
    day = dt.date(2025, 4, 1)

    def pays(*dates):
        return spark.createDataFrame([(d, None, k, "a") for k, d in enumerate(dates)], schemas.PAYS)

    store_table(pays(day, None, None), table)
    store_table(pays(None), table, [None])
    assert [r.pay_date for r in read_table(spark, table).orderBy("pay_date").collect()] == [None, day]
    store_table(pays(), table, [day])
    assert [r.pay_date for r in read_table(spark, table).collect()] == [None]


# --- SQL results


def test_payers_match_sql(spark, sf01, tmp_path):
    df = product_sql.run_sql_text_to_product_table(spark, sf01, root=str(tmp_path))
    assert_same_rows(df, duck(sf01), product_sql.PAYERS_4_WEEKS_SQL)


def test_results_replace_rows_and_columns_and_failures_leave_them(spark, sf001, tmp_path):
    def run(text, **params):
        return product_sql.run_sql_text_to_product_table(spark, sf001, text, "t", root=str(tmp_path), **params)

    one = run("SELECT :x AS a, count(*) AS n FROM taps WHERE day < :pivot_date; ", x="it's")
    assert one.columns == ["a", "n"] and one.first().a == "it's"
    files = data_files(tmp_path)
    for bad, error in {
        "SELECT :missing FROM taps": product_sql.MissingParameter,
        "SELECT nothing FROM taps": AnalysisException,
        "SELECT 1 AS a, 2 AS a": AnalysisException,
        "DROP TABLE taps": ParseException,
        "SELECT raise_error('stop') AS a FROM taps": Exception,
    }.items():
        with pytest.raises(error):
            run(bad)
        assert one.first().a == "it's"
    assert {f for f in data_files(tmp_path) if "_temporary" not in str(f)} == files
    two = run("WITH p AS (SELECT * FROM prints) SELECT position AS slot FROM (SELECT event_data.position FROM p) -- all")
    assert two.columns == ["slot"] and two.count() == spark.read.parquet(f"{sf001}/prints.parquet").count()
    assert not spark.catalog.tableExists("taps")
