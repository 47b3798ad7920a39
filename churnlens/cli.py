"""Command-line entry points for scheduled runs.

    python -m churnlens load-checkout-fact-hour --data-dir D --fact-path P --date 2026-03-02 --hour 00
    python -m churnlens backfill-checkout-fact-day --data-dir D --fact-path P --date 2026-03-02
    python -m churnlens churn-report --data-dir D [--version N]
    python -m churnlens train-churn-model --data-dir D [--keyed-split] [--out-dir O]
    python -m churnlens ingest-usage-csv --data-dir D --out-path P
    python -m churnlens load-usage-files --csv-path C --out-path P
    python -m churnlens merge-usage-updates --data-dir D --table-path T [--batch B]
    python -m churnlens delete-usage-rows --data-dir D --table-path T (--state S | --all)
    python -m churnlens restore-usage-version --data-dir D --table-path T --version N [--request R]
    python -m churnlens usage-table-history --data-dir D --table-path T

The last four change or list one lasting usage table, which the first change creates.

Each command builds (or joins) a Spark session, runs one job and prints a short
summary; the cluster's own settings (master, checkpoint folder, memory) come from
spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from churnlens.operators.churn_model import MAX_DEPTH, NUM_TREES
from churnlens.operators.spend import with_report_headers
from churnlens.plans import checkout_fact, churn_model, usage_ingest, usage_reports, usage_versions
from churnlens.schemas import CHURN_FEATURES


def _spark(app: str) -> SparkSession:
    return SparkSession.builder.appName(app).getOrCreate()


def _hour(text: str) -> str:
    if len(text) != 2 or not text.isdigit() or int(text) > 23:
        raise argparse.ArgumentTypeError("hour must be two digits, 00 to 23")
    return text


def _date(text: str) -> str:
    parts = text.split("-")
    if len(parts) != 3 or [len(p) for p in parts] != [4, 2, 2] or not all(p.isdigit() for p in parts):
        raise argparse.ArgumentTypeError("date must be YYYY-MM-DD")
    return text


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="churnlens", description="Churn and checkout clickstream jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    hour = sub.add_parser("load-checkout-fact-hour", help="load one landing hour into the checkout fact table")
    hour.add_argument("--data-dir", required=True)
    hour.add_argument("--fact-path", required=True)
    hour.add_argument("--date", required=True, type=_date)
    hour.add_argument("--hour", required=True, type=_hour)

    day = sub.add_parser("backfill-checkout-fact-day", help="load every landing hour of one date")
    day.add_argument("--data-dir", required=True)
    day.add_argument("--fact-path", required=True)
    day.add_argument("--date", required=True, type=_date)

    report = sub.add_parser("churn-report", help="churned customers per $10 spend band")
    report.add_argument("--data-dir", required=True)
    report.add_argument("--version", type=int, default=None, help="read the managed usage table at this version")

    train = sub.add_parser("train-churn-model", help="train, evaluate, record and save the churn forest")
    train.add_argument("--data-dir", required=True)
    train.add_argument("--keyed-split", action="store_true")
    train.add_argument("--out-dir", default=None, help="folder of models and runs, shared by several runs")
    train.add_argument("--max-depth", type=int, default=MAX_DEPTH)
    train.add_argument("--num-trees", type=int, default=NUM_TREES)
    train.add_argument("--features", nargs="+", default=CHURN_FEATURES, metavar="COLUMN")

    ingest = sub.add_parser("ingest-usage-csv", help="parse raw export lines into the typed usage table")
    ingest.add_argument("--data-dir", required=True)
    ingest.add_argument("--out-path", required=True)

    files = sub.add_parser("load-usage-files", help="load CSV export files into a new typed usage table")
    files.add_argument("--csv-path", required=True)
    files.add_argument("--out-path", required=True)

    merge = sub.add_parser("merge-usage-updates", help="merge correction batches into the usage table")
    merge.add_argument("--batch", type=int, default=None, help="only this batch; otherwise all that are not merged yet")
    delete = sub.add_parser("delete-usage-rows", help="delete usage rows as a new version")
    rows = delete.add_mutually_exclusive_group(required=True)
    rows.add_argument("--state", help="the rows of this state")
    rows.add_argument("--all", action="store_true", help="every row")
    restore = sub.add_parser("restore-usage-version", help="record a version that equals an earlier one")
    restore.add_argument("--version", type=int, required=True)
    restore.add_argument("--request", default=None, help="name of this request; a retry under it records nothing again")
    history = sub.add_parser("usage-table-history", help="list the versions of the usage table")
    for command in (merge, delete, restore, history):
        command.add_argument("--data-dir", required=True)
        command.add_argument("--table-path", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = _spark(f"churnlens {args.command}")
    if args.command == "load-checkout-fact-hour":
        rows = checkout_fact.load_checkout_fact_hour(spark, args.data_dir, args.date, args.hour, args.fact_path).count()
        print(json.dumps({"date": args.date, "hour": args.hour, "rows": rows, "fact_path": args.fact_path}))
    elif args.command == "backfill-checkout-fact-day":
        rows = checkout_fact.backfill_checkout_fact_day(spark, args.data_dir, args.date, args.fact_path).count()
        print(json.dumps({"date": args.date, "rows": rows, "fact_path": args.fact_path}))
    elif args.command == "churn-report":
        if args.version is None:
            report = usage_reports.churn_by_spend_band(spark, args.data_dir)
        else:
            report = usage_reports.churn_by_spend_band_at_version(spark, args.data_dir, args.version)
        with_report_headers(report).show(truncate=False)
    elif args.command == "train-churn-model":
        settings = {"features": args.features, "max_depth": args.max_depth, "num_trees": args.num_trees}
        run, runs_path = churn_model.run_training(spark, args.data_dir, args.keyed_split, args.out_dir, **settings)
        print(json.dumps({**run.record, "runs_path": runs_path}))
    elif args.command == "ingest-usage-csv":
        rows = usage_ingest.ingest_usage_csv(spark, args.data_dir, args.out_path).count()
        print(json.dumps({"rows": rows, "out_path": args.out_path}))
    elif args.command == "load-usage-files":
        rows = usage_ingest.load_usage_files(spark, args.csv_path, args.out_path).count()
        print(json.dumps({"rows": rows, "out_path": args.out_path}))
    elif args.command == "merge-usage-updates":
        if args.batch is None:
            table = usage_versions.merge_usage_update_batches(spark, args.data_dir, path=args.table_path)
        else:
            table = usage_versions.merge_usage_updates(spark, args.data_dir, args.batch, path=args.table_path)
        print(json.dumps({"rows": table.count(), "table_path": args.table_path}))
    elif args.command == "delete-usage-rows":
        rows = usage_versions.delete_usage_rows(spark, args.data_dir, args.state, path=args.table_path).count()
        print(json.dumps({"rows": rows, "table_path": args.table_path}))
    elif args.command == "restore-usage-version":
        changes = usage_versions.restore_usage_version(spark, args.data_dir, args.version, args.table_path, args.request)
        print(json.dumps({"changed_rows": changes.agg({"copies": "sum"}).first()[0] or 0, "table_path": args.table_path}))
    elif args.command == "usage-table-history":
        usage_versions.usage_table_history(spark, args.data_dir, args.table_path).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
