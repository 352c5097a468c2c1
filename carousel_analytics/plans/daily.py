"""The scheduled daily feature build and its SQL-text form.

A daily run checks that every source day the pivot needs has rows, builds the features and
stores them in the environment's product table, partitioned by pivot so a re-run replaces
its own pivot and nothing else.  When a needed day is missing it stops before writing.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics import schemas
from carousel_analytics.plans.backfill import read_feature_partitions, write_feature_partitions
from carousel_analytics.plans.features import weighted_features
from carousel_analytics.plans.quality import source_readiness
from carousel_analytics.sources.tables import product_table_path, read_sources, storage_root
from carousel_analytics.windows import parse_date


class SourcesNotReady(RuntimeError):
    """A source day the features need has no rows."""

    def __init__(self, missing: list[tuple[str, dt.date]]):
        self.missing = missing
        shown = ", ".join(f"{s} {d}" for s, d in missing[:10])
        more = "" if len(missing) <= 10 else f" and {len(missing) - 10} more"
        super().__init__(f"missing source days: {shown}{more}")


def check_sources_ready(
    spark: SparkSession, sources: dict[str, DataFrame], pivot: dt.date
) -> None:
    """Raise ``SourcesNotReady`` when any needed source day has no rows.

    Only the readiness report (one row per needed day, 77 for the default windows) comes
    back to the driver.
    """
    missing = (
        source_readiness(spark, sources, pivot)
        .where(F.col("is_missing"))
        .orderBy("source", "day")
        .collect()
    )
    if missing:
        raise SourcesNotReady([(r.source, r.day) for r in missing])


def daily_feature_run(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    pivot: str | dt.date,
    dest: str,
) -> DataFrame:
    """Check readiness, build the features of ``pivot``, store them under ``dest`` and
    return the stored rows (without ``pivot_date``)."""
    p = parse_date(pivot)
    check_sources_ready(spark, sources, p)
    rows = weighted_features(sources["prints"], sources["taps"], sources["pays"], p)
    write_feature_partitions(rows.select(F.lit(p).alias("pivot_date"), "*"), dest, p, p)
    return read_feature_partitions(spark, dest, p, p).select(schemas.FEATURE_COLUMNS)


def run_daily_feature_run(
    spark: SparkSession,
    tables_dir: str,
    pivot: str = "2025-04-01",
    env: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Readiness check, then the pivot's features stored in the environment's product table."""
    names = ("prints", "taps", "pays")
    sources = dict(zip(names, read_sources(spark, tables_dir, *names)))
    dest = product_table_path(
        root or f"{storage_root(spark)}/daily", env, "carousel_features"
    )
    return daily_feature_run(spark, sources, pivot, dest)


def feature_sql_text() -> str:
    """The stored Spark SQL text of the feature query."""
    return resources.files("carousel_analytics.plans").joinpath("carousel_features.sql").read_text()


def register_environment(spark: SparkSession, env: str, sources: dict[str, DataFrame]) -> None:
    """Expose an environment's source tables as ``raw_<env>_<source>`` views."""
    if not env.isidentifier():
        raise ValueError(f"bad environment name {env!r}")
    for name, df in sources.items():
        df.createOrReplaceTempView(f"raw_{env}_{name}")


def run_parameterized_sql(
    spark: SparkSession, text: str, pivot_date: str | dt.date, environment: str, **params
) -> DataFrame:
    """Run a stored SQL text with ``:pivot_date``, ``:environment`` and any other named
    parameters bound at run time.  Values are never pasted into the text; the pivot must be
    a valid ``YYYY-MM-DD`` date and the environment a plain name."""
    p = parse_date(pivot_date)
    if not environment.isidentifier():
        raise ValueError(f"bad environment name {environment!r}")
    return spark.sql(text, args={"pivot_date": p, "environment": environment, **params})


def run_feature_sql(spark: SparkSession, pivot: str | dt.date, env: str) -> DataFrame:
    """Run the stored feature SQL with the pivot and environment bound as parameters.

    The pivot is validated before anything is read; a malformed date raises.
    """
    return run_parameterized_sql(spark, feature_sql_text(), pivot, env)


def run_feature_sql_template(
    spark: SparkSession, tables_dir: str, pivot: str = "2025-04-01", env: str = "dev"
) -> DataFrame:
    """The feature rows from the stored SQL text with bound parameters."""
    parse_date(pivot)
    names = ("prints", "taps", "pays")
    register_environment(spark, env, dict(zip(names, read_sources(spark, tables_dir, *names))))
    return run_feature_sql(spark, pivot, env)
