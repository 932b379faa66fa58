"""Command line: run an audit job against a landing bucket.

    python -m logaudit run requests --root s3a://bucket --store s3a://audit/uri --ledger s3a://audit/ledger
    spark-submit --py-files logaudit.zip logaudit/__main__.py run requests --root ... --store ... --ledger ...
    python -m logaudit stream shop --root ... --store ... --ledger ... --checkpoint ...
    python -m logaudit audit requests --root ... --out ...
    python -m logaudit compact requests --store ... --ledger ...

``run`` audits the objects not yet in the ledger, upserts the stored
metrics and records the objects (``--archive`` also moves them to
``archive/logs/``); ``stream`` does the same as a file stream that archives
what it consumed; ``audit`` writes a one-off audit of every pending object
to a new Parquet path; ``compact`` folds the committed runs of a store and
its ledger into new snapshots, so later reads start from them.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logaudit.plans.jobs import JOBS
from logaudit.plans.run import csv_batch_reader, open_store, run_audit
from logaudit.sinks.ledger import Ledger
from logaudit.sources.csv_logs import read_landing
from logaudit.sources.listing import list_landing
from logaudit.streaming.archive import stream_audit


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="logaudit", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = ap.add_subparsers(dest="command", required=True)
    for name in ("run", "stream", "audit", "compact"):
        p = sub.add_parser(name)
        p.add_argument("log_type", choices=sorted(JOBS))
        if name != "compact":
            p.add_argument("--root", required=True, help="landing bucket or folder holding raw/logs/")
        if name == "audit":
            p.add_argument("--out", required=True, help="new Parquet path for the audit")
        else:
            p.add_argument("--store", required=True, help="keyed metrics table folder")
            p.add_argument("--ledger", required=True, help="ingest ledger folder")
        if name == "run":
            p.add_argument("--archive", action="store_true", help="move read objects to archive/logs/")
        if name == "stream":
            p.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    return ap


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logaudit-{args.command}-{args.log_type}").getOrCreate()
    job = JOBS[args.log_type]
    if args.command == "audit":
        job.audit(read_landing(spark, args.root, job.schema)).write.parquet(args.out)
        return 0
    store = open_store(spark, job, args.store)
    ledger = Ledger(spark, args.ledger)
    if args.command == "compact":
        print(f"store snapshot up to run {store.compact(ledger.committed())}; ledger snapshot up to run {ledger.compact()}")
        return 0
    if args.command == "run":
        result = run_audit(
            spark, job, list_landing(spark, args.root, job.log_type), csv_batch_reader(spark, job),
            store, ledger, archive=args.archive,
        )
        print(f"run {result.run_id}: {result.status}")
    else:
        runs = stream_audit(spark, job, args.root, store, ledger, args.checkpoint)
        print(f"committed runs: {runs}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
