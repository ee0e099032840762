"""Run one job and write its result: ``spark-submit --py-files bazaar.zip -m bazaar`` or ``python -m bazaar``.

    python -m bazaar best_sellers s3://bucket/landed s3://bucket/reports/best_sellers --param k=20

The job is looked up by name in ``bazaar.plans``; ``--param name=value``
passes keyword parameters, converted to the type that the job declares
(a list is given comma-separated).  The result
is written as Parquet, or CSV with ``--format csv``.
"""

from __future__ import annotations

import argparse
import sys
import typing

from pyspark.sql import SparkSession

from bazaar.plans import catalog, categories, feed, search, state

MODULES = (catalog, categories, feed, search, state)


def find_job(name: str):
    """The public job function called ``name`` in one of the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def job_parameters(job, given: list[str]) -> dict:
    """``name=value`` texts as keyword arguments of ``job``, each of its declared type."""
    declared = typing.get_type_hints(job)
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in declared or name in ("spark", "tables_dir", "return"):
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        kinds = {typing.get_origin(t) or t for t in typing.get_args(declared[name]) or (declared[name],)}
        if list in kinds:
            out[name] = value.split(",")
        else:
            out[name] = next((cast for cast in (int, float) if cast in kinds), str)(value)
    return out


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="bazaar", description="Run one bazaar job and write its result.")
    ap.add_argument("job")
    ap.add_argument("tables_dir", help="folder holding the landed tables as <name>.parquet")
    ap.add_argument("output", help="where to write the result")
    ap.add_argument("--param", action="append", default=[], help="name=value keyword parameter of the job")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = ap.parse_args(argv)
    job = find_job(args.job)
    params = job_parameters(job, args.param)
    spark = SparkSession.builder.appName(f"bazaar-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **params)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.output)
    else:
        getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
