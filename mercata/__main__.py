"""Command line: run the layered refresh or write one report.

    python -m mercata refresh SOURCE_FOLDER WAREHOUSE_ROOT [--format csv]
    python -m mercata report NAME SOURCE_FOLDER OUTPUT_PATH [--as csv]
    python -m mercata list

Under spark-submit the session comes from the submit settings; run directly,
it is a local session on all cores.
"""

from __future__ import annotations

import argparse
import sys

from mercata.plans import commerce, lineage_reports, quality_checks, warehouse_jobs
from mercata.plans.refresh import LayeredRefresh
from mercata.session import build_session
from mercata.sources.tables import SourceEntry, marketplace_manifest

REPORT_MODULES = (commerce, quality_checks, lineage_reports, warehouse_jobs)
SKIP = {"events", "raw", "staged", "build_fact", "build_mart", "run_refresh", "quality_results", "stored_kpis",
        "existing_warehouse_profile"}


def reports() -> dict:
    """Every job ``(spark, folder) -> DataFrame`` by name."""
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in SKIP
                    and getattr(fn, "__module__", "") == module.__name__ and not isinstance(fn, type)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest, validate, stage, build the fact and the mart")
    refresh.add_argument("source")
    refresh.add_argument("warehouse")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name")
    report.add_argument("source")
    report.add_argument("output")
    report.add_argument("--as", dest="fmt", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = build_session()
    if args.command == "refresh":
        manifest = [SourceEntry(e.table, e.source, args.format) for e in marketplace_manifest()]
        result = LayeredRefresh(spark, args.source, args.warehouse, manifest=manifest).run()
        result.tables(spark).show(50, truncate=False)
        return 0
    jobs = reports()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    df = jobs[args.name](spark, args.source)
    writer = df.write.mode("overwrite")
    if args.fmt == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
