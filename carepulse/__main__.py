"""Command line.

    python -m carepulse list
    python -m carepulse layers SOURCE_DIR BASE [--layers bronze,silver,gold] [--state SP] [--years 2024] [--months 2,6]
    python -m carepulse analysis BASE
    python -m carepulse job NAME SOURCE_DIR OUTPUT [--format parquet|csv|json]

``layers`` materialises the chosen layers under BASE (bronze needs
SOURCE_DIR) and prints the table report; ``analysis`` then stores the charts'
data and both models under BASE/analysis.  ``job`` runs one job and writes its
result to OUTPUT, replacing what was there.  The session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carepulse import jobs
from carepulse.config import DEFAULT_SLICE, Slice
from carepulse.plans import layers
from carepulse.plans.analysis import run_analysis
from carepulse.session import build_session
from carepulse.sources.landed import LandedSources
from carepulse.sources.tables import TableStore, replace_table


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("layers", help="materialise bronze, silver and gold")
    run.add_argument("source_dir")
    run.add_argument("base")
    run.add_argument("--layers", default="bronze,silver,gold")
    run.add_argument("--state", default=DEFAULT_SLICE.state, help="abbreviation, such as SP")
    run.add_argument("--years", default=",".join(map(str, DEFAULT_SLICE.years)))
    run.add_argument("--months", default=",".join(map(str, DEFAULT_SLICE.months)))
    analysis = sub.add_parser("analysis", help="charts' data and models from stored layers")
    analysis.add_argument("base")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name", choices=job_names())
    job.add_argument("source_dir")
    job.add_argument("output")
    job.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "layers":
        chosen = tuple(x for x in args.layers.split(",") if x)
        sources = LandedSources(spark, args.source_dir) if "bronze" in chosen else None
        years, months = (tuple(int(x) for x in text.split(",") if x) for text in (args.years, args.months))
        slice_ = Slice(args.state, years, months)
        layers.run_layers(spark, TableStore(spark, args.base), sources, chosen, slice_).show(truncate=False)
        return 0
    if args.command == "analysis":
        run_analysis(spark, TableStore(spark, args.base)).show(truncate=False)
        return 0
    result = getattr(jobs, args.name)(spark, args.source_dir)
    options = {"header": "true"} if args.format == "csv" else {}
    rows = replace_table(result, args.output, fmt=args.format, options=options)
    print(f"{args.name}: {rows} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
