"""A/B readouts and estimates for new orders.  All small rows are made up for the tests."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.plans import experiments, payments
from tests.helpers import assert_same_rows, duck

START = dt.date(2025, 4, 1)


def events(spark, rows):
    """Events from (user, offer, slot, days after START)."""
    made = [(u, {"position": s, "value_prop": o}, START + dt.timedelta(days=d)) for u, o, s, d in rows]
    return spark.createDataFrame(made, "user_id long, event_data struct<position: long, value_prop: string>, day date")


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_experiment_readout_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(experiments.run_experiment_readout(spark, tables), duck(tables), experiments.EXPERIMENT_READOUT_SQL)


def test_readout_without_enough_users_is_null(spark):
    pays = spark.createDataFrame([], schemas.PAYS)
    prints = events(spark, [(1, "a", 0, 0), (None, "a", 0, 0), (2, "a", 0, -1)])
    rows = experiments.experiment_readout(
        experiments.user_outcomes(prints, events(spark, [(1, "a", 0, 1), (2, "a", 0, 1)]), pays, START),
        F.col("user_id") % 2 != 0,
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("taps", 0, 1, None, 1.0, None, None),
        ("pays", 0, 1, None, 0.0, None, None),
        ("amount", 0, 1, None, 0.0, None, None),
    ]


def test_earlier_behaviour_is_taken_out_of_the_lift(spark):
    # Every user taps as often as before; treated users tap once more.
    before = {u: u // 2 for u in range(1, 41)}
    taps = [(u, "a", 0, -3) for u, n in before.items() for _ in range(n)]
    taps += [(u, "a", 0, 2) for u, n in before.items() for _ in range(n + u % 2)]
    outcomes = experiments.user_outcomes(
        events(spark, [(u, "a", 0, 0) for u in before]), events(spark, taps), spark.createDataFrame([], schemas.PAYS), START
    )
    row = experiments.experiment_readout(outcomes, F.col("user_id") % 2 != 0).first()
    assert abs(row.lift - 1) < 0.05 and row.std_err < 0.05
    assert row.mean_treated == row.mean_control  # treated users tapped less before


def test_new_order_is_judged_by_prints_in_its_slots(spark):
    order = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "b", 0)], "user_id long, value_prop string, slot int")
    prints = events(
        spark,
        [(1, "a", 0, 0), (1, "a", 1, 0), (1, "a", 1, 1), (1, "b", 1, 0), (1, "b", 1, 0), (2, "b", 0, 0)]
        + [(3, "a", 0, 0), (1, "a", 7, 0), (1, None, 0, 0), (1, "a", 0, 9), (None, "a", 0, 0)],
    )
    taps = events(spark, [(1, "a", 0, 0), (1, "a", 0, 0), (1, "a", 1, 1), (2, "b", 0, 3)])
    got = {r.position: tuple(r)[1:] for r in experiments.order_tap_rate(prints, taps, order, START).collect()}
    # Offer a stands in slot 0 once in three prints and is tapped there; b once in three, not tapped.
    assert got[0] == (2, 2, 0.5, 0.5)
    assert got[1] == (4, 2, 0.25, 0.0)
    assert got[None][:2] == (6, 4) and got[None][2] == 2 / 6 and abs(got[None][3] - 3 / 9) < 1e-12


def test_quantiles_of_amounts_of_any_size(spark):
    amounts = ["-9999999999999999.99", "-0.01", "0.00", "0.01", "0.01", "10485.76", "10485.77", "9999999999999999.99"]
    rows = [(START, decimal.Decimal(a), 1, offer) for offer in ("a", None) for a in amounts]
    rows += [(START, None, 1, "a"), (START, None, 1, "empty"), (START, decimal.Decimal("5.00"), 1, "one")]
    got = {r.value_prop: tuple(r)[1:] for r in payments.pay_amount_quantiles(spark.createDataFrame(rows, schemas.PAYS)).collect()}
    top = decimal.Decimal(amounts[-1])
    assert got == {
        "a": (8, decimal.Decimal("0.01"), top, top),
        None: (8, decimal.Decimal("0.01"), top, top),
        "one": (1, *[decimal.Decimal("5.00")] * 3),
    }
