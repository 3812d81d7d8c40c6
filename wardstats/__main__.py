"""Command line: run a load, a stream or a report job.

    python -m wardstats init   --store STORE
    python -m wardstats reset  --store STORE
    python -m wardstats withdraw --store STORE FILE_ID...
    python -m wardstats load-csv --store STORE --kind capacity|ratings [--date YYYY-MM-DD] PATH...
    python -m wardstats load   --tables ROOT --store STORE [--seed]
    python -m wardstats stream --tables ROOT --store STORE --landing DIR --kind capacity|ratings
    python -m wardstats report NAME --tables ROOT [--week YYYY-MM-DD] [--state XX] [--zip ZIP]
                               [--emergency-only] [--scores N ...] [--out PATH]

``reset`` starts a store over and ``withdraw`` takes wrongly delivered files back
out of it. ``load-csv`` takes the files as they were delivered; ratings files need the
date of their snapshot. ``report`` runs any job of ``wardstats.plans`` by name and writes its rows
as Parquet to ``--out`` (or shows the first rows). The session takes its
master and settings from ``spark-submit``; a shared ``spark.checkpoint.dir``
is needed by the iterative jobs and the store run.
"""

from __future__ import annotations

import argparse
import inspect

from wardstats.plans import facilities, feeds, loads, ratings, reports, restore, sites, store, trends
from wardstats.session import build_session
from wardstats.sources.landed import read_landed_files
from wardstats.streaming.loader import run_feed_stream

MODULES = (loads, reports, ratings, trends, facilities, feeds, sites, restore)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardstats")
    sub = parser.add_subparsers(dest="command", required=True)
    init = sub.add_parser("init", help="create a store with empty tables")
    init.add_argument("--store", required=True)
    reset = sub.add_parser("reset", help="empty the tables of a store; earlier versions stay readable")
    reset.add_argument("--store", required=True)
    withdraw = sub.add_parser("withdraw", help="take loaded files back out of a store")
    withdraw.add_argument("--store", required=True)
    withdraw.add_argument("file_ids", type=int, nargs="+")
    load_csv = sub.add_parser("load-csv", help="load delivered CSV files into a store")
    load_csv.add_argument("--store", required=True)
    load_csv.add_argument("--kind", choices=("capacity", "ratings"), required=True)
    load_csv.add_argument("--date", help="date of the ratings")
    load_csv.add_argument("paths", nargs="+")
    load = sub.add_parser("load", help="apply every delivered file not yet loaded to a store")
    load.add_argument("--tables", required=True)
    load.add_argument("--store", required=True)
    load.add_argument("--seed", action="store_true", help="first create the store from the stored tables")
    stream = sub.add_parser("stream", help="load landed files one per micro-batch")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--kind", choices=("capacity", "ratings"), required=True)
    stream.add_argument("--progress", help="stream checkpoint folder")
    report = sub.add_parser("report", help="run one job and write or show its rows")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--week")
    report.add_argument("--state")
    report.add_argument("--zip", dest="zip_code")
    report.add_argument("--emergency-only", action="store_true", default=None)
    report.add_argument("--scores", type=int, nargs="*")
    report.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "init":
        store.init_store(spark, args.store)
    elif args.command == "reset":
        store.reset_store(spark, args.store).show()
    elif args.command == "withdraw":
        ids = spark.createDataFrame([(i,) for i in args.file_ids], "file_id long")
        store.withdraw_files(spark, args.store, ids).show(truncate=False)
    elif args.command == "load-csv":
        files = read_landed_files(spark, args.paths, args.kind, args.date)
        store.load_csv_files(spark, args.store, files).show(1000, truncate=False)
    elif args.command == "load":
        if args.seed:
            store.seed_store(spark, args.tables, args.store)
        store.apply_feed_files(spark, args.tables, args.store).show(truncate=False)
    elif args.command == "stream":
        run_feed_stream(spark, args.tables, args.store, args.landing, args.kind, args.progress)
    else:
        fn = _job(args.name)
        options = ("week", "state", "zip_code", "emergency_only", "scores")
        kwargs = {o: getattr(args, o) for o in options if getattr(args, o) is not None}
        unknown = kwargs.keys() - inspect.signature(fn).parameters.keys()
        if unknown:
            parser.error(f"{args.name} takes no {', '.join(sorted(unknown))}")
        df = fn(spark, args.tables, **kwargs)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
