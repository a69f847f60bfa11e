"""Command line: run one job over a raw dump and show (or save) its result.

    python -m pollpulse refresh_all_marts /data/dump --out /data/marts
    python -m pollpulse describe_features /data/dump --save /data/reports/describe
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("plans.marts", "plans.ingest", "plans.features", "plans.profiling", "plans.segmentation",
           "plans.deskew", "plans.clusters", "plans.explain", "plans.engagement", "plans.reports",
           "plans.incremental", "streaming.activity")


# Functions that return an unbounded stream rather than a result table.
STREAM_SOURCES = {"activity_stream"}


def jobs() -> dict:
    """Every public job function ``(spark, source_dir, ...)`` of the plan modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"pollpulse.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            required = [p.name for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "source_dir"] and not required and attr not in STREAM_SOURCES:
                found[attr] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pollpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder of the raw tables (one Parquet table per name)")
    parser.add_argument("--out", help="output folder for jobs that publish tables")
    parser.add_argument("--save", help="publish the job's result as a table in this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args()

    from pollpulse.session import get_session
    from pollpulse.sources.sinks import publish_table

    spark = get_session()
    fn = available[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.save:
        print(publish_table(result, args.save, args.job))
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
