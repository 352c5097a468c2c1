"""Command line: run one job over a folder of tables and store its result as Parquet.

    spark-submit --py-files carousel_analytics.zip carousel_analytics/__main__.py \\
        carousel_features /data/carousel /data/out/features --param pivot=2025-04-01

or ``python -m carousel_analytics ...`` with a local Spark.  ``--param name=value``
overrides a job's keyword parameters (dates, environment, window lengths).  The job list
is printed by ``python -m carousel_analytics --list``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from carousel_analytics.plans import (
    activity,
    approximate,
    backfill,
    daily,
    experiments,
    feature_steps,
    features,
    loading,
    models,
    payments,
    point_in_time,
    quality,
    release,
    serving,
    spellings,
    streams,
    summaries,
    training,
    users,
)

MODULES = (
    activity, approximate, backfill, daily, experiments, feature_steps, features, loading, models,
    payments, point_in_time, quality, release, serving, spellings, streams, summaries, training, users,
)


def available_jobs() -> dict[str, Callable]:
    """Every ``run_<name>`` job of the plans, by name."""
    jobs = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                jobs[attr.removeprefix("run_")] = fn
    return jobs


def _coerce(fn: Callable, params: dict[str, str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for name, raw in params.items():
        if name not in sig.parameters or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown parameter {name!r} for this job")
        default = sig.parameters[name].default
        if isinstance(default, bool):
            out[name] = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(raw)
        elif isinstance(default, float):
            out[name] = float(raw)
        elif isinstance(default, tuple):
            out[name] = tuple(raw.split(","))
        else:
            out[name] = raw
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carousel_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    fn = jobs[args.job]

    from pyspark.sql import SparkSession

    from carousel_analytics.sources.tables import materialize_query

    spark = SparkSession.builder.appName(f"carousel-{args.job}").getOrCreate()
    materialize_query(fn(spark, args.tables_dir, **_coerce(fn, params)), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
