"""Command line: publish the shop's reports from input locations to report folders and tables.

    spark-submit --py-files cartograph.zip cartograph/cli.py --out /lake/reports \\
        --purchases /lake/landing/raw --blocks /lake/blocks.csv --locations /lake/locations.csv \\
        [--report countries] [--jdbc-url URL --table countries=top_countries --jdbc-user USER --jdbc-password-env VAR]

``--purchases`` is a ``yyyy/MM/dd`` tree of purchase lines; blocks and
locations are CSV files with a header.  ``--data`` names instead a folder of
the Parquet tables ``purchase_events``, ``ip_blocks`` and ``locations``.  Each
report is written to its own folder under ``--out`` and replaces the rows of
the table that ``--table`` names for it, after its rows were checked.  A report that
fails leaves the other reports' outputs as they were; the exit status is
non-zero when any report failed.  The password is read from the environment
variable the caller names, never from arguments.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from cartograph.config import checkpoint_root
from cartograph.plans.publish import REPORTS, Target, run_reports
from cartograph.sources.tables import ShopFiles, shop_tables


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cartograph", description=__doc__.splitlines()[0])
    parser.add_argument("--data", help="folder of the input Parquet tables")
    parser.add_argument("--purchases", help="tree of landed purchase lines")
    parser.add_argument("--blocks", help="block CSV")
    parser.add_argument("--locations", help="location CSV")
    parser.add_argument("--out", required=True, help="folder that receives one folder per report")
    parser.add_argument("--report", action="append", choices=list(REPORTS), help="run only this report; may be repeated")
    parser.add_argument("--table", action="append", default=[], metavar="REPORT=TABLE", help="relational table of a report")
    parser.add_argument("--exact-keys", action="store_true", help="the tables tell keys apart that differ in trailing spaces only")
    parser.add_argument("--jdbc-url", help="JDBC URL of the database holding the report tables")
    parser.add_argument("--jdbc-user", help="database user")
    parser.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    args = parser.parse_args(argv)
    if not args.data and not args.purchases:
        parser.error("name the inputs with --data, or with --purchases, --blocks and --locations")
    if any(table.partition("=")[0] not in REPORTS or not table.partition("=")[2] for table in args.table):
        parser.error(f"--table takes REPORT=TABLE with a report of {', '.join(REPORTS)}")
    if args.table and not args.jdbc_url:
        parser.error("--table needs --jdbc-url")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_arguments(argv)
    properties = {}
    if args.jdbc_user:
        properties["user"] = args.jdbc_user
    if args.jdbc_password_env:
        properties["password"] = os.environ[args.jdbc_password_env]
    targets = {name: Target(args.jdbc_url, table, properties, args.exact_keys)
               for name, _, table in (t.partition("=") for t in args.table)}

    spark = SparkSession.builder.appName("cartograph-reports").getOrCreate()
    checkpoint_root(spark)
    shop = shop_tables(spark, args.data) if args.data else ShopFiles(spark, args.purchases, args.blocks, args.locations)
    done, failed = run_reports(shop, args.out, targets, args.report)
    for name in done:
        print(f"{name}: ok")
    for name, error in failed.items():
        print(f"{name}: failed: {error}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
