"""History aggregations: per-key counts of prints, taps and attributed pays.

Each is a grouped count with map-side partial aggregation, so a hot user or offer is
combined inside every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators.windows import filter_history
from carousel_analytics.windows import FeatureWindows

SLOT_KEYS = ["user_id", "value_prop", "position"]
OFFER_KEYS = ["user_id", "value_prop"]


def keys_present(keys: list[str]) -> Column:
    """True when none of the key columns is NULL (a NULL key never joins)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def print_history(prints: DataFrame, w: FeatureWindows) -> DataFrame:
    """History prints per user, offer and slot (NULL keys form their own groups)."""
    flat = filter_history(flatten_event_data(prints), "day", w)
    return flat.groupBy(*SLOT_KEYS).agg(F.count(F.lit(1)).alias("q_prints_past"))


def tap_history(taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """History taps per user, offer and slot (NULL keys form their own groups)."""
    flat = filter_history(flatten_event_data(taps), "day", w)
    return flat.groupBy(*SLOT_KEYS).agg(F.count(F.lit(1)).alias("q_taps_past"))


def daily_pay_pairs(pays: DataFrame, taps_daily: DataFrame) -> DataFrame:
    """Pay/tap pair counts and amounts per user, offer and day.

    ``pays`` has ``user_id, value_prop, day, total``; ``taps_daily`` has ``user_id,
    value_prop, day, n_taps`` with non-NULL keys.  A pay with ``k`` same-day taps of its
    user and offer forms ``k`` pairs, so instead of materialising the pairs both sides are
    reduced to one row per key first and the pair totals are ``n_pays * k`` and
    ``sum(total) * k``.  This keeps the join linear even when one user has many pays and
    taps on one day.
    """
    day_keys = OFFER_KEYS + ["day"]
    pay_days = (
        pays.where(keys_present(day_keys))
        .groupBy(*day_keys)
        .agg(F.count(F.lit(1)).alias("n_pays"), F.sum("total").alias("pay_total"))
    )
    k = F.col("n_taps")
    return pay_days.join(taps_daily, day_keys, "inner").select(
        *day_keys,
        (F.col("n_pays") * k).alias("q_pays"),
        (F.col("pay_total") * k.cast("decimal(20,0)")).alias("sum_pays"),
    )


def taps_per_day(taps_flat: DataFrame) -> DataFrame:
    """Taps per user, offer and day over any position, for keys with no NULL part."""
    day_keys = OFFER_KEYS + ["day"]
    return (
        taps_flat.where(keys_present(day_keys))
        .groupBy(*day_keys)
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )


def pay_history(pays: DataFrame, taps: DataFrame, w: FeatureWindows) -> DataFrame:
    """History pays per user and offer, each counted once per same-day history tap.

    ``q_pays_past`` is the number of (pay, tap) pairs and ``sum_pays_past`` the sum of
    ``total`` over them; a NULL total counts but adds nothing, and a group whose totals are
    all NULL sums to 0.
    """
    pays_hist = filter_history(
        pays.select(*OFFER_KEYS, F.col("pay_date").alias("day"), "total"), "day", w
    )
    taps_hist = taps_per_day(filter_history(flatten_event_data(taps), "day", w))
    return pay_totals(daily_pay_pairs(pays_hist, taps_hist), OFFER_KEYS)


def pay_totals(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Sum daily pair counts and amounts per key: ``q_pays_past`` and ``sum_pays_past``
    (0 when every total of the key is NULL)."""
    return pairs.groupBy(*keys).agg(
        F.sum("q_pays").alias("q_pays_past"),
        F.coalesce(F.sum("sum_pays"), F.lit(0))
        .cast(schemas.MONEY_SUM)
        .alias("sum_pays_past"),
    )
