"""Command line for the scheduled jobs.

    python -m pitlane refresh SOURCE WAREHOUSE   # bronze -> silver -> gold, prints row counts
    python -m pitlane quality SOURCE             # data-quality report of the raw tables
    python -m pitlane export SOURCE OUT          # serving tables as JSON records

SOURCE holds one Parquet table per raw source table.  The session takes its
settings from the environment (spark-submit / spark-defaults); the jobs need
spark.checkpoint.dir to name shared storage.
"""

from __future__ import annotations

import argparse

from pitlane.operators import quality
from pitlane.plans import pipeline
from pitlane.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitlane")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load raw tables and rebuild the typed and serving layers")
    refresh.add_argument("source")
    refresh.add_argument("warehouse")
    check = sub.add_parser("quality", help="print the data-quality report")
    check.add_argument("source")
    export = sub.add_parser("export", help="write the serving tables as JSON records")
    export.add_argument("source")
    export.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        report = pipeline.warehouse_refresh(spark, args.source, args.warehouse)
    elif args.command == "quality":
        report = quality.data_quality_report(spark, args.source)
    else:
        report = pipeline.export_gold_json(spark, args.source, args.out)
    report.show(200, truncate=False)


if __name__ == "__main__":
    main()
