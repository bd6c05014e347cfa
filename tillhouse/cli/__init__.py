"""CLI entry point: ``python -m tillhouse COMMAND``. Exits with 1 on a failed check or any error, otherwise 0."""

import argparse
import logging
from collections.abc import Sequence

from tillhouse.cli import batch, reports, streams
from tillhouse.cli.arguments import key_value
from tillhouse.session import build_session, build_iceberg_settings, build_s3_settings
from tillhouse.sources.checkpoints import SourceReplacedError
from tillhouse.sources.scratch import clean_up_scratch, set_default_folder
from tillhouse.sources.tables import UnreadableTableError
from tillhouse.sources.warehouse import TABLE_FORMATS, Warehouse

log = logging.getLogger("tillhouse")


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument_group("warehouse and session").add_argument
    add_option(
        "--root",
        required=True,
        help="folder for Parquet tables, CSV files, reports and checkpoints",
    )
    add_option(
        "--namespace",
        default="default",
        help="namespace of the tables; for Iceberg, CATALOG.NAMESPACE",
    )
    add_option(
        "--format",
        default=TABLE_FORMATS[0],
        choices=TABLE_FORMATS,
        help="storage format of the tables",
    )
    add_option(
        "--table",
        action="append",
        default=[],
        type=key_value,
        metavar="USUAL=OWN",
        help="rename a table",
    )
    add_option(
        "--iceberg-location",
        help="declare the namespace's catalog as an Iceberg Hadoop catalog in this folder",
    )
    add_option("--s3-endpoint", help="address of an S3-compatible store")
    add_option("--master", help="Spark master; by default that of spark-submit")
    add_option(
        "--conf",
        action="append",
        default=[],
        type=key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A Spark warehouse for online-shop events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, batch, reports):
        module.command.add_to(subparsers, common_parser)
    return parser


def open_warehouse(args: argparse.Namespace) -> Warehouse:
    settings = {}
    if args.iceberg_location:
        settings |= build_iceberg_settings(
            args.namespace.partition(".")[0], args.iceberg_location
        )
    if args.s3_endpoint:
        settings |= build_s3_settings(args.s3_endpoint)
    spark = build_session(
        f"tillhouse {args.command}", args.master, settings | dict(args.conf)
    )
    warehouse = Warehouse(
        spark, args.root, args.namespace, args.format, dict(args.table)
    )
    set_default_folder(spark, f"{warehouse.root}/scratch")
    return warehouse


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        warehouse = open_warehouse(args)
        try:
            return 1 if args.run(warehouse, args) is False else 0
        finally:
            clean_up_scratch(warehouse.spark)
    except (UnreadableTableError, SourceReplacedError) as error:
        log.error("%s failed: %s", args.command, error)
    except Exception:
        log.exception("%s failed", args.command)
    return 1
