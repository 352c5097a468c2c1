"""Rows that stand in tables many times, and histories of many pivots.  All rows are made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.operators import models
from carousel_analytics.plans.comparison import compare_environments
from carousel_analytics.sources.erasure import erase_users
from carousel_analytics.sources.tables import store_table
from carousel_analytics.sources.versions import COPIES, StoredTable, read_counted
from tests.helpers import normalize_rows, spark_rows

DAY = dt.date(2025, 4, 1)


def sources(spark, prints, taps, pays=()):
    """Prints and taps as (user, offer, slot, days after DAY, copies), pays as (user, offer, days after DAY, total)."""
    def events(rows):
        found = [(u, (s, o), DAY + dt.timedelta(d)) for u, o, s, d, n in rows for _ in range(n)]
        return spark.createDataFrame(found, schemas.EVENTS)

    paid = [(DAY + dt.timedelta(d), total, u, o) for u, o, d, total in pays]
    return events(prints), events(taps), spark.createDataFrame(paid, schemas.PAYS)


def files_hold(spark, table):
    """The number of rows in the files of a stored table."""
    return spark.read.option("basePath", table).parquet(f"{table}/version=*").count()


def write_sources(srcs, folder):
    for name, df in zip(("prints", "taps", "pays"), srcs):
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# One user's 300 prints and 200 taps of an offer on one day are 60,000 feature rows for each pivot.
HOT = [(1, "a", 0, 3, 300), (2, "a", 0, 3, 2)], [(1, "a", 0, 3, 200)]


def test_the_tap_model_is_fitted_on_different_rows_only(spark, monkeypatch):
    seen, fit = [], models.LogisticRegression.fit
    monkeypatch.setattr(models.LogisticRegression, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    rows = spark.range(4000).select(
        (F.col("id") % 4 == 0).cast("long").alias("bol_tap_same_day"), (F.col("id") % 3).alias("q_prints_past"),
        *[F.lit(0).alias(c) for c in models.TAP_MODEL_INPUTS[1:]], F.lit(2).alias("weight"),
    )
    coefficients = models.fit_tap_model(rows)
    assert seen == [6]
    assert abs(coefficients["intercept"] - math.log(1 / 3)) < 0.01


def counted_pays(spark, path, *rows):
    """A counted table of pays: (user, copies), all on one day."""
    table = StoredTable(path, f"{path}/_commits", schemas.PAYS, "pay_date", counted=True)
    schema = schemas.PAYS.simpleString().removeprefix("struct<").removesuffix(">") + f",{COPIES}:bigint"
    store_table(spark.createDataFrame([(DAY, None, u, "a", n) for u, n in rows], schema), table)
    return table


MANY = 10**12  # far too many copies to repeat


def test_much_repeated_rows_are_compared_by_their_number(spark, tmp_path):
    main = {"pays": counted_pays(spark, f"{tmp_path}/main", (1, MANY), (2, 5))}
    dev = {"pays": counted_pays(spark, f"{tmp_path}/dev", (1, MANY), (1, 7), (3, 1))}
    found = compare_environments(spark, main, dev, {"pays": "pay_date"}, f"{tmp_path}/differences")
    assert spark_rows(found) == [("pays", DAY, MANY + 5, MANY + 8, MANY)]


def test_users_are_erased_without_repeating_the_rows_of_others(spark, tmp_path):
    table = counted_pays(spark, f"{tmp_path}/pays", (1, MANY), (2, MANY), (None, 3))
    erase_users(spark, [table], spark.createDataFrame([(1,)], "user_id long"))
    left = read_counted(spark, table).select("user_id", COPIES)
    assert normalize_rows(spark_rows(left)) == normalize_rows([(2, MANY), (None, 3)])
