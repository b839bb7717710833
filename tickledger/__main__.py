"""Command line for the stored-layer jobs, for use with spark-submit.

    python -m tickledger reports --tables /data/market --out /data/gold
    spark-submit --py-files tickledger.zip tickledger/__main__.py reports --tables /data/market --out /data/gold
    python -m tickledger facts --tables /data/market --out /data/silver/hourly_facts
    python -m tickledger backfill --tables /data/market --facts /data/silver/hourly_facts --month 2024-06
    python -m tickledger merge --tables /data/market --facts /data/silver/hourly_facts --received-from "2024-12-01 00:00:00"
    python -m tickledger ingest --tables /data/market --out /data/bronze/orders_from_json

Table names default to order_docs, companies and index_ticks inside the
--tables folder. The session comes from spark-submit's configuration; set
spark.checkpoint.dir to a shared folder for the jobs that cut lineage.
"""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickledger.plans import ingest, store
from tickledger.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    reports = sub.add_parser("reports", help="build hourly facts and publish the four CSV reports")
    reports.add_argument("--tables", required=True)
    reports.add_argument("--out", required=True)
    reports.add_argument("--orders-table", default="order_docs")
    reports.add_argument("--companies-table", default="companies")
    reports.add_argument("--index-table", default="index_ticks")
    reports.add_argument("--single-file", action="store_true", help="one named CSV file per report")

    facts = sub.add_parser("facts", help="store the hourly fact table partitioned by month")
    facts.add_argument("--tables", required=True)
    facts.add_argument("--out", required=True)

    backfill = sub.add_parser("backfill", help="rebuild one month of a stored fact table")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--facts", required=True)
    backfill.add_argument("--month", required=True, help="yyyy-MM")

    merge = sub.add_parser("merge", help="merge orders received from a time on into a stored fact table")
    merge.add_argument("--tables", required=True)
    merge.add_argument("--facts", required=True)
    merge.add_argument("--received-from", required=True, help="UTC time, yyyy-MM-dd HH:mm:ss")

    ingest_cmd = sub.add_parser("ingest", help="parse raw JSON order lines into documents and a quarantine")
    ingest_cmd.add_argument("--tables", required=True)
    ingest_cmd.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tickledger-{args.command}").getOrCreate()
    if args.command == "reports":
        store.market_reports_job(
            spark,
            args.tables,
            out=args.out,
            orders_table=args.orders_table,
            companies_table=args.companies_table,
            index_table=args.index_table,
            single_file=args.single_file,
        )
    elif args.command == "facts":
        store.build_facts_table(spark, args.tables, args.out)
    elif args.command == "backfill":
        store.rebuild_month(
            spark,
            args.facts,
            args.month,
            read_table(spark, args.tables, "order_docs"),
            read_table(spark, args.tables, "companies"),
            read_table(spark, args.tables, "index_ticks"),
        )
    elif args.command == "merge":
        orders = read_table(spark, args.tables, "order_docs")
        late = orders.where(F.col("received_at") >= F.to_timestamp(F.lit(args.received_from)))
        store.merge_orders_into_facts(
            spark,
            args.facts,
            late,
            orders,
            read_table(spark, args.tables, "companies"),
            read_table(spark, args.tables, "index_ticks"),
        )
    elif args.command == "ingest":
        ingest.ingest_order_json(spark, args.tables, out=args.out)


if __name__ == "__main__":
    main()
