"""Hand-derived case covering every window boundary, fan-out and NULL rule of the features.

Rows are made up for the test; pivot 2020-12-01 puts history on 11-03 .. 11-23 and the
label week on 11-24 .. 11-30.
"""

import datetime as dt
from decimal import Decimal

from carousel_analytics import schemas
from carousel_analytics.plans.features import carousel_features

PRINTS = """\
1,a,0,2020-11-02
1,a,0,2020-11-03
1,a,0,2020-11-23
1,a,0,2020-11-24
1,a,0,2020-11-30
1,a,0,2020-12-01
2,a,0,2020-11-10
2,a,0,2020-11-25
2,a,1,2020-11-25
3,a,0,2020-11-26
4,a,0,2020-11-27
4,a,0,2020-11-27
5,a,,2020-11-13
5,a,,2020-11-28
6,a,0,2020-11-29
7,,,2020-11-29
7,a,0,
8,a,0,2020-11-30
9,a,0,2020-11-15"""

TAPS = """\
1,a,0,2020-11-02
1,a,0,2020-11-03
1,a,0,2020-11-23
1,a,0,2020-11-24
1,a,0,2020-12-01
2,a,0,2020-11-10
2,a,1,2020-11-25
3,a,0,2020-11-12
3,a,1,2020-11-12
4,a,0,2020-11-27
4,a,0,2020-11-27
4,a,0,2020-11-27
5,a,,2020-11-13
5,a,,2020-11-28
6,a,0,2020-11-14
7,b,0,2020-11-29"""

PAYS = """\
2020-11-02,1000.00,1,a
2020-11-03,10.50,1,a
2020-11-23,4.25,1,a
2020-11-24,2000.00,1,a
2020-11-10,7.00,2,a
2020-11-10,9.00,2,b
2020-11-11,50.00,2,a
2020-11-12,5.00,3,a
2020-11-12,-1.25,3,a
2020-11-13,3.00,5,a
2020-11-14,,6,a"""

EXPECTED = """\
1,a,0,2020-11-24,1,2,2,2,14.75
1,a,0,2020-11-30,0,2,2,2,14.75
2,a,0,2020-11-25,0,1,1,1,7.00
2,a,1,2020-11-25,1,0,0,1,7.00
3,a,0,2020-11-26,0,0,1,4,7.50
4,a,0,2020-11-27,1,0,0,0,0.00
4,a,0,2020-11-27,1,0,0,0,0.00
4,a,0,2020-11-27,1,0,0,0,0.00
4,a,0,2020-11-27,1,0,0,0,0.00
4,a,0,2020-11-27,1,0,0,0,0.00
4,a,0,2020-11-27,1,0,0,0,0.00
5,a,,2020-11-28,0,0,0,1,3.00
6,a,0,2020-11-29,0,0,1,1,0.00
7,,,2020-11-29,0,0,0,0,0.00
8,a,0,2020-11-30,0,0,0,0,0.00"""


def _v(s, conv):
    return conv(s) if s != "" else None


def events(spark, text, null_struct_users=(7,)):
    rows, seen_null = [], set()
    for line in text.splitlines():
        u, vp, pos, day = line.split(",")
        uid = int(u)
        if uid in null_struct_users and vp == "" and pos == "" and uid not in seen_null:
            seen_null.add(uid)
            ed = None
        else:
            ed = (_v(pos, int), _v(vp, str))
        rows.append((uid, ed, _v(day, dt.date.fromisoformat)))
    return spark.createDataFrame(rows, schemas.EVENTS)


def pays(spark):
    rows = []
    for line in PAYS.splitlines():
        d, total, u, vp = line.split(",")
        rows.append((dt.date.fromisoformat(d), _v(total, Decimal), int(u), vp))
    return spark.createDataFrame(rows, schemas.PAYS)


def expected_rows():
    out = []
    for line in EXPECTED.splitlines():
        u, vp, pos, day, b, qp, qt, qy, s = line.split(",")
        out.append(
            (int(u), _v(vp, str), _v(pos, int), dt.date.fromisoformat(day),
             int(b), int(qp), int(qt), int(qy), Decimal(s))
        )
    return out


def _types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def _sort(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_golden_case(spark):
    df = carousel_features(
        events(spark, PRINTS), events(spark, TAPS), pays(spark), "2020-12-01"
    )
    assert _types(df.schema) == _types(schemas.FEATURES)
    got = [tuple(r) for r in df.collect()]
    assert _sort(got) == _sort(expected_rows())


def test_empty_taps_give_zero_measures(spark):
    empty = spark.createDataFrame([], schemas.EVENTS)
    df = carousel_features(events(spark, PRINTS), empty, pays(spark), "2020-12-01")
    rows = df.collect()
    assert len(rows) == 11
    assert all(r.bol_tap_same_day == 0 and r.q_taps_past == 0 and r.q_pays_past == 0 for r in rows)


def test_empty_prints_give_no_rows(spark):
    empty = spark.createDataFrame([], schemas.EVENTS)
    df = carousel_features(empty, events(spark, TAPS), pays(spark), "2020-12-01")
    assert df.count() == 0
    assert _types(df.schema) == _types(schemas.FEATURES)


def test_replicate_chunks_large_counts(spark, monkeypatch):
    from carousel_analytics.operators import joins

    monkeypatch.setattr(joins, "COPY_CHUNK", 3)
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 3)], "k string, n long")
    out = joins.replicate(df, "n", index_col="i").collect()
    got = sorted((r.k, r.i) for r in out)
    assert got == [("a", 1)] + [("b", i) for i in range(1, 8)] + [("c", i) for i in range(1, 4)]
