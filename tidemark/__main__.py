"""Command line: run one layer or the whole daily run, e.g. under spark-submit.

    spark-submit --py-files tidemark.zip tidemark/__main__.py daily \
        --jdbc-url URL --lake s3a://lake --split-partitions 64
    python -m tidemark refresh --lake /data/lake

JDBC credentials and the driver class come from ``--jdbc-property key=value``.
"""

from __future__ import annotations

import argparse

from tidemark.functions.lineage import Run
from tidemark.plans.daily import daily_run
from tidemark.plans.backfill import publish_status_versions
from tidemark.plans.layers import ingest_batch, publish_reports, refresh_current
from tidemark.plans.versions_report import publish_category_versions
from tidemark.session import build_session, input_bytes, shuffle_partitions_for
from tidemark.sources.history import read_history
from tidemark.streaming.current import fold_changes, stream_current
from tidemark.tables import TABLES


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("layer", choices=["ingest", "refresh", "publish", "daily", "stream", "backfill"])
    parser.add_argument("--lake", required=True, help="root holding bronze/, silver/ and gold/")
    parser.add_argument("--jdbc-url", help="source database, for ingest and daily")
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--split-partitions", type=int, help="read each source table in this many key ranges")
    parser.add_argument("--source-schema", help="schema of the source tables, such as dbo")
    parser.add_argument("--run-id", help="run id; a fresh UUID by default")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark settings")
    parser.add_argument("--table", choices=[spec.name for spec in TABLES], help="stream: the table to keep current")
    parser.add_argument("--trigger", default="1 minute", help="stream: polling interval")
    parser.add_argument("--once", action="store_true", help="stream: process what has arrived, then stop")
    parser.add_argument("--incremental", action="store_true",
                        help="daily: merge the new batch into the stored current tables")
    parser.add_argument("--modified-column", metavar="COLUMN",
                        help="daily: fetch only rows whose COLUMN is later than the table's last extraction")
    parser.add_argument("--size-shuffles", action="store_true",
                        help="set spark.sql.shuffle.partitions from the size of the histories")
    return parser


def _pairs(items: list[str]) -> dict[str, str]:
    return dict(item.split("=", 1) for item in items)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.layer in ("ingest", "daily") and not args.jdbc_url:
        raise SystemExit("--jdbc-url is required for ingest and daily")
    if args.layer == "stream" and not args.table:
        raise SystemExit("--table is required for stream")
    spark = build_session("tidemark", conf=_pairs(args.conf))
    root = args.lake.rstrip("/")
    if args.size_shuffles:
        size = input_bytes(spark, [f"{root}/bronze/{spec.name}" for spec in TABLES])
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(size)))
    props = _pairs(args.jdbc_property)
    tables = [spec.in_schema(args.source_schema) for spec in TABLES] if args.source_schema else TABLES
    run = Run(args.run_id, Run.new().at) if args.run_id else Run.new()
    if args.layer == "ingest":
        out = ingest_batch(spark, args.jdbc_url, f"{root}/bronze", run, tables, props,
                           split_partitions=args.split_partitions)
    elif args.layer == "refresh":
        out = refresh_current(spark, {spec: f"{root}/bronze/{spec.name}" for spec in TABLES}, f"{root}/silver")
    elif args.layer == "publish":
        out = publish_reports(spark, f"{root}/silver", f"{root}/gold")
    elif args.layer == "backfill":
        orders = read_history(spark, f"{root}/bronze/orders")
        products = read_history(spark, f"{root}/bronze/products")
        written = [
            ("orders_summary_by_status_by_batch",
             len(publish_status_versions(spark, orders, f"{root}/gold/orders_summary_by_status_by_batch"))),
            ("revenue_by_category_by_run",
             len(publish_category_versions(orders, products, f"{root}/gold/revenue_by_category_by_run"))),
        ]
        out = spark.createDataFrame(written, "report_name string, versions int")
    elif args.layer == "stream":
        spec = next(spec for spec in TABLES if spec.name == args.table)
        source = f"{root}/bronze/{spec.name}"
        query = stream_current(spark, source, read_history(spark, source).schema, spec, f"{root}/silver/{spec.name}",
                               f"{root}/_checkpoints/stream_{spec.name}", available_now=args.once,
                               processing_time=args.trigger)
        query.awaitTermination()
        fold_changes(spark, f"{root}/silver/{spec.name}", spec)
        return
    else:
        out = daily_run(spark, args.jdbc_url, root, run, props, split_partitions=args.split_partitions,
                        incremental=args.incremental, tables=tables, modified=args.modified_column)
    out.show(truncate=False)


if __name__ == "__main__":
    main()
