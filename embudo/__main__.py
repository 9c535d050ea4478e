"""Command-line runner: ``python -m embudo <job> --root <tables> [--out <folder>] [--param k=v ...]``.

Runs one job of :mod:`embudo.jobs` and writes its result as Parquet to ``--out`` (or prints
the first rows). Suitable for a scheduler's task or ``spark-submit``; the session takes its
settings from the environment (``spark-submit --conf``) plus the recommended defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from embudo import jobs
from embudo.plans.settings import ReportSettings
from embudo.session import RECOMMENDED_CONF
from embudo.sources import Source


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


def typed(text: str, default):
    """A parameter's text as the type of its default; lists are separated by commas."""
    if isinstance(default, tuple):
        return tuple(typed(part, default[0] if default else None) for part in text.split(","))
    return type(default)(text) if isinstance(default, (int, float)) else text


def arguments(job, given: dict[str, str]) -> dict:
    """Keyword arguments for ``job`` from parameters as text. Report settings are gathered in ``settings``, and
    those named ``new_...`` in ``new_settings``; fields that aren't given keep the job's default."""
    known = inspect.signature(job).parameters
    found, rest = {}, dict(given)
    for name, prefix in (("new_settings", "new_"), ("settings", "")):
        if name in known:
            tuned = {f.name: typed(rest.pop(prefix + f.name), f.default) for f in fields(ReportSettings) if prefix + f.name in rest}
            found |= {name: replace(known[name].default, **tuned)} if tuned else {}
    return found | {name: typed(text, known[name].default if name in known else None) for name, text in rest.items()}


def main(argv: list[str] | None = None) -> int:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="embudo", description="Run one job over a folder of tables.")
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--schema", help="catalog schema holding the tables, instead of --root")
    parser.add_argument("--logs", help="folder of the scheduler's log tree, instead of the table task_logs")
    parser.add_argument("--out", help="folder to write the result to as Parquet (overwritten)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter or report setting, e.g. as_of=2026-02-28 (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if not (args.root or args.schema or args.logs):
        parser.error("one of --root, --schema and --logs is needed")

    source = Source(args.root, args.schema, args.logs) if args.schema or args.logs else args.root
    params = arguments(catalogue[args.job], dict(p.split("=", 1) for p in args.param))
    builder = SparkSession.builder.appName(f"embudo-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = catalogue[args.job](spark, source, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
