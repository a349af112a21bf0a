"""Command-line entry points, for ``spark-submit`` or ``python -m flightlake``.

    python -m flightlake refresh  RAW ROOT [--csv]      raw extract to published silver + star
    python -m flightlake clean    RAW SILVER [--csv]    cleaning job only (full overwrite)
    python -m flightlake star     SILVER GOLD           modelling job only
    python -m flightlake stream   LANDING ROOT          incremental load of arrived extract files
    python -m flightlake report   NAME FOLDER OUT       one report or analysis of a table folder, as Parquet

RAW is a Parquet extract, or with ``--csv`` a folder of delivered CSV files
(Windows-1252, original headers). Writing jobs need ``spark.checkpoint.dir``
to name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans import analyses, cleaning, profiling, raw_analyses, reports, star, warehouse
from flightlake.sources import tables
from flightlake.streaming.extract_stream import STATE_STORE, StreamPaths, start_extract_stream

REPORT_MODULES = (reports, analyses, raw_analyses, profiling, cleaning, star, warehouse)


def _raw(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return cleaning.read_delivery(spark, path) if csv else spark.read.parquet(path)


def report_runner(name: str):
    """The ``run_<name>`` function of the first module that defines it."""
    for module in REPORT_MODULES:
        runner = getattr(module, f"run_{name}", None)
        if runner is not None:
            return runner
    raise SystemExit(f"unknown report: {name}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="flightlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw extract to published silver and star")
    refresh.add_argument("raw")
    refresh.add_argument("root")
    refresh.add_argument("--csv", action="store_true")
    clean = sub.add_parser("clean", help="cleaning job only")
    clean.add_argument("raw")
    clean.add_argument("silver")
    clean.add_argument("--csv", action="store_true")
    model = sub.add_parser("star", help="modelling job only")
    model.add_argument("silver")
    model.add_argument("gold")
    stream = sub.add_parser("stream", help="incremental load of arrived extract files")
    stream.add_argument("landing")
    stream.add_argument("root")
    stream.add_argument("--max-files", type=int, default=16)
    stream.add_argument("--continuous", action="store_true", help="keep polling instead of stopping")
    report = sub.add_parser("report", help="one report or analysis of a table folder")
    report.add_argument("name")
    report.add_argument("folder")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"flightlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        sizes = warehouse.refresh_warehouse(spark, _raw(spark, args.raw, args.csv), args.root)
        result = {r.table_name: r.row_count for r in sizes.collect()}
    elif args.command == "clean":
        result = cleaning.write_silver(spark, _raw(spark, args.raw, args.csv), args.silver)
    elif args.command == "star":
        result = star.write_star(spark, spark.read.parquet(args.silver), args.gold)
    elif args.command == "stream":
        for setting, value in STATE_STORE.items():
            spark.conf.set(setting, value)
        query = start_extract_stream(spark, args.landing, StreamPaths(args.root),
                                     max_files_per_trigger=args.max_files,
                                     available_now=not args.continuous)
        query.awaitTermination()
        result = {"batches": len(query.recentProgress)}
    else:
        tables.overwrite(report_runner(args.name)(spark, args.folder), args.out)
        result = {"written": args.out}
    print(json.dumps(result, default=str))
    return result
