"""Any SQL query over an environment's tables, with its result stored as a product table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carousel_analytics.sources.tables import product_table_path, read_sources, storage_root
from carousel_analytics.sources.versions import commit, new_version, read_latest, version_path
from carousel_analytics.windows import parse_date


class MissingParameter(ValueError):
    """A SQL text names a parameter that was given no value."""


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and no views, so that a text's table names mean only its tables."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def store_query_result(
    spark: SparkSession,
    text: str,
    params: Mapping[str, object],
    tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    dest: str,
) -> DataFrame:
    """Run one query and store its rows and columns at ``dest`` in place of earlier ones; returns the table.

    ``tables`` gives the tables that the text may name, read with the session it is called with.
    ``params`` are values for the text's ``:name`` parameters; they are bound, never pasted into the text.
    The text is checked before any data is read: a parameter without a value, an unknown column or a
    text that is not a query stops the run.  The result becomes visible once it is complete, so a
    failed run leaves the earlier table readable.
    """
    session = _own_session(spark)
    for name, df in tables(session).items():
        df.createOrReplaceTempView(name)
    try:
        # Only a query can stand in brackets; a comment at its end stops at the line break.
        result = session.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)", args=dict(params))
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise MissingParameter(f"no value for parameter {error.getMessageParameters()['name']}") from error
        raise
    version, log = new_version(), f"{dest}/_commits"
    result.write.parquet(version_path(dest, version))
    commit(spark, log, version, {dest: None})
    return read_latest(spark, log, dest)


# Who paid in the four weeks before a pivot: payments, the latest one and their sum.
PAYERS_4_WEEKS = """
SELECT user_id, count(*) AS n_pays, max(pay_date) AS last_pay, sum(total) AS sum_total
FROM pays
WHERE pay_date >= date_sub(:pivot_date, 28) AND pay_date < :pivot_date
GROUP BY user_id
"""


def run_sql_text_to_product_table(
    spark: SparkSession,
    tables_dir: str,
    text: str = PAYERS_4_WEEKS,
    table: str = "payers_4_weeks",
    pivot_date: str | dt.date = "2025-04-01",
    env: str = "dev",
    root: str | None = None,
    **params,
) -> DataFrame:
    """Store the result of a SQL text over ``prints``, ``taps`` and ``pays`` as the environment's product table
    ``table``.  The text may use ``:pivot_date``, ``:environment`` and any other given parameter."""
    if not table.isidentifier():
        raise ValueError(f"bad table name {table!r}")
    names = ("prints", "taps", "pays")
    return store_query_result(
        spark,
        text,
        {"pivot_date": parse_date(pivot_date), "environment": env, **params},
        lambda session: dict(zip(names, read_sources(session, tables_dir, *names))),
        product_table_path(root or f"{storage_root(spark)}/sql", env, table),
    )


# DuckDB statement of the payers of the four weeks before 2025-04-01.
PAYERS_4_WEEKS_SQL = """
SELECT user_id, count(*) AS n_pays, max(pay_date) AS last_pay, CAST(sum(total) AS DECIMAL(28, 2)) AS sum_total
FROM pays WHERE pay_date >= DATE '2025-04-01' - 28 AND pay_date < DATE '2025-04-01'
GROUP BY user_id
"""
