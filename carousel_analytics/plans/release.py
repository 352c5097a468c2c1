"""Weekly releases of the tap model: train, judge against the model in use, keep the better one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carousel_analytics import schemas
from carousel_analytics.operators.models import fit_tap_model, tap_log_odds
from carousel_analytics.plans.backfill import weighted_features_at
from carousel_analytics.sources.tables import product_table_path, read_sources, storage_root, store_table
from carousel_analytics.sources.versions import StoredTable, read_table
from carousel_analytics.windows import date_range, parse_date

WEEK = dt.timedelta(days=7)

# One row a week: the new model (``trained_on`` and ``coefficients`` are NULL if none could be trained), how
# it did, and the pivot whose rows trained the model in use afterwards.
RELEASES = (
    T.StructType()
    .add("pivot_date", T.DateType())
    .add("n_rows", T.LongType())
    .add("new_loss", T.DoubleType())
    .add("current_loss", T.DoubleType())
    .add("model_pivot", T.DateType())
    .add("trained_on", T.DateType())
    .add("coefficients", T.MapType(T.StringType(), T.DoubleType()))
)
COMPACT_FEATURES = T.StructType([*schemas.PIVOTED_FEATURES.fields, T.StructField("weight", T.LongType())])


def releases_table(root: str, env: str) -> StoredTable:
    path = product_table_path(root, env, "tap_model_releases")
    return StoredTable(path, f"{path}/_commits", RELEASES, "pivot_date")


def model_in_use(spark: SparkSession, releases: StoredTable, before: dt.date | None = None) -> tuple | None:
    """The pivot that trained the model in use and its coefficients; None if there is no model.

    ``before`` asks for the model in use before that week's release.
    """
    rows = sorted(read_table(spark, releases).collect(), key=lambda r: r.pivot_date)  # one row a week
    rows = [r for r in rows if before is None or r.pivot_date < before]
    if not rows or rows[-1].model_pivot is None:
        return None
    chosen = rows[-1].model_pivot
    return chosen, next(r.coefficients for r in rows if r.trained_on == chosen)


def mean_log_loss(coefs: dict[str, float]) -> Column:
    """The mean loss over compact feature rows; it stays exact where a probability is close to 0 or 1."""
    z, y, w = tap_log_odds(coefs), F.col("bol_tap_same_day"), F.col("weight")
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    return F.sum(w * loss) / F.sum(w)


def release_tap_model(
    train: DataFrame, judged: DataFrame, pivot: dt.date, releases: StoredTable, tolerance: float = 0.01
) -> None:
    """Train on the week before ``pivot``, judge on the pivot's own rows, and store model and decision.

    The new model is put to use unless its loss exceeds that of the model in use by more than ``tolerance``.
    Without rows to judge on, a model in use stays.  A re-run for a pivot replaces its model and decision.
    Both inputs are compact feature rows.
    """
    spark = train.sparkSession
    current = model_in_use(spark, releases, before=pivot)
    labels = train.select("bol_tap_same_day").distinct().count()
    new = (pivot - WEEK, fit_tap_model(train)) if labels > 1 else None
    losses = [mean_log_loss(m[1]) if m else F.lit(None).cast("double") for m in (new, current)]
    n_rows, new_loss, current_loss = judged.agg(F.coalesce(F.sum("weight"), F.lit(0)), *losses).first()
    is_better = current_loss is not None and new_loss is not None and new_loss <= (1 + tolerance) * current_loss
    chosen = new if new and (current is None or is_better) else current
    row = (pivot, n_rows, new_loss, current_loss, chosen and chosen[0], *(new or (None, None)))
    store_table(spark.createDataFrame([row], RELEASES), releases, [pivot])


def run_weekly_model_release(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-08",
    end: str = "2025-05-03",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Release a model for every seventh pivot from ``start`` to ``end``; returns the decisions as stored.

    The features of all weeks are built in one job and stored by pivot, so each release reads two weeks.
    """
    base = root or f"{storage_root(spark)}/model-release"
    pivots = date_range(start, end)[::7]
    path = product_table_path(base, env, "weekly_features")
    features = StoredTable(path, f"{path}/_commits", COMPACT_FEATURES, "pivot_date")
    sources = read_sources(spark, tables_dir, "prints", "taps", "pays")
    store_table(weighted_features_at(*sources, [parse_date(start) - WEEK, *pivots]), features)
    stored, releases = read_table(spark, features), releases_table(base, env)
    for pivot in pivots:
        train, judged = (stored.where(F.col("pivot_date") == F.lit(p)) for p in (pivot - WEEK, pivot))
        release_tap_model(train, judged, pivot, releases)
    found = read_table(spark, releases).where(F.col("pivot_date").isin(pivots))
    return found.select("pivot_date", "n_rows", "new_loss", "current_loss", "model_pivot")
