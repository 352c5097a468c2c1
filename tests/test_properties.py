"""Properties of the feature rows on generated tables (rows are made up by Hypothesis)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carousel_analytics import schemas
from carousel_analytics.plans.features import carousel_features

PIVOT = dt.date(2021, 3, 1)
DAYS = st.one_of(st.none(), st.integers(-35, 3).map(lambda k: PIVOT + dt.timedelta(days=k)))
USERS = st.one_of(st.none(), st.integers(1, 3))
OFFERS = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b"]))
POSITIONS = st.one_of(st.none(), st.integers(0, 1))
EVENT = st.tuples(USERS, st.one_of(st.none(), st.tuples(POSITIONS, OFFERS)), DAYS)
PAY = st.tuples(DAYS, st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 100)), USERS, OFFERS)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, prints, taps, pays):
    return (
        spark.createDataFrame(prints, schemas.EVENTS),
        spark.createDataFrame(taps, schemas.EVENTS),
        spark.createDataFrame(pays, schemas.PAYS),
    )


def _flat(ev):
    u, ed, d = ev
    return (u, ed[1] if ed else None, ed[0] if ed else None, d)


@SETTINGS
@given(st.lists(EVENT, max_size=25), st.lists(EVENT, max_size=25), st.lists(PAY, max_size=15))
def test_row_count_is_sum_of_fanout(spark, prints, taps, pays):
    df = carousel_features(*_frames(spark, prints, taps, pays), PIVOT)
    label_lo = PIVOT - dt.timedelta(days=7)
    tap_keys = Counter(
        _flat(t) for t in taps
        if t[2] is not None and label_lo <= t[2] < PIVOT and None not in _flat(t)
    )
    want = 0
    for p in prints:
        if p[2] is not None and label_lo <= p[2] < PIVOT:
            key = _flat(p)
            want += max(tap_keys[key] if None not in key else 0, 1)
    assert df.count() == want


@SETTINGS
@given(st.lists(EVENT, max_size=25), st.lists(EVENT, max_size=25), st.lists(PAY, max_size=15), st.integers(-40, 40))
def test_shifting_all_dates_shifts_only_day(spark, prints, taps, pays, shift):
    delta = dt.timedelta(days=shift)

    def move_ev(rows):
        return [(u, ed, d + delta if d else None) for u, ed, d in rows]

    base = carousel_features(*_frames(spark, prints, taps, pays), PIVOT).collect()
    moved_pays = [(d + delta if d else None, t, u, v) for d, t, u, v in pays]
    moved = carousel_features(
        *_frames(spark, move_ev(prints), move_ev(taps), moved_pays), PIVOT + delta
    ).collect()
    shifted = sorted((tuple(r[:3]) + (r[3] + delta,) + tuple(r[4:]) for r in base), key=repr)
    assert shifted == sorted(map(tuple, moved), key=repr)


@SETTINGS
@given(st.lists(EVENT, max_size=25), st.lists(EVENT, max_size=25), st.lists(PAY, max_size=15),
       st.lists(EVENT, max_size=10), st.lists(PAY, max_size=5))
def test_rows_outside_the_lookback_change_nothing(spark, prints, taps, pays, noise_ev, noise_pay):
    far = [(u, ed, PIVOT + dt.timedelta(days=(5 if i % 2 else -40))) for i, (u, ed, _) in enumerate(noise_ev)]
    far_pays = [(PIVOT + dt.timedelta(days=-60), t, u, v) for _, t, u, v in noise_pay]
    a = carousel_features(*_frames(spark, prints, taps, pays), PIVOT).collect()
    b = carousel_features(*_frames(spark, prints + far, taps + far, pays + far_pays), PIVOT).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
