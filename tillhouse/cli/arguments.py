"""Command registration and shared CLI options."""

import argparse
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from inspect import signature

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.times import as_utc
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.sources.topics import ArchivedTopic, FolderTopic, KafkaTopic
from tillhouse.sources.warehouse import Warehouse

Handler = Callable[[Warehouse, argparse.Namespace], bool | None]
Option = Callable[[argparse.ArgumentParser], object]


class CommandRegistry:
    """Decorator that registers functions as subcommands of the same name. Handlers return False to signal failure."""

    def __init__(self):
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers, common_parser: argparse.ArgumentParser) -> None:
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(
                name, help=summary, description=summary, parents=[common_parser]
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(name: str, description: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def flag(name: str, description: str) -> Option:
    return option(name, description, action="store_true")


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


NOW = option(
    "--now",
    "the clock, in ISO-8601; UTC unless it has an offset",
    type=moment,
    default="now",
)
READ_OPTIONS = option(
    "--read-option",
    "an option of the source, such as maxOffsetsPerTrigger or maxBytesPerTrigger",
    action="append",
    default=[],
    type=key_value,
    metavar="KEY=VALUE",
)
EXTRA_FIELDS = option(
    "--extra-fields",
    "payload fields to keep besides the nine, such as 'quantity bigint'",
)


def topic_options(parser: argparse.ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="a Kafka topic"
    )
    topic_group.add_argument(
        "--archive",
        metavar="PATH",
        help="messages stored as Parquet with their offsets",
    )
    topic_group.add_argument(
        "--folder", metavar="PATH", help="text files with one JSON message per line"
    )


def topic_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> KafkaTopic | ArchivedTopic | FolderTopic:
    options = dict(args.read_option)
    if args.kafka:
        return KafkaTopic(spark, *args.kafka, options)
    return (
        ArchivedTopic(spark, args.archive, options)
        if args.archive
        else FolderTopic(spark, args.folder, options)
    )


def payload_schema_from_args(args: argparse.Namespace) -> StructType:
    return (
        StructType([*EVENT_SCHEMA, *StructType.fromDDL(args.extra_fields)])
        if args.extra_fields
        else EVENT_SCHEMA
    )


def parse_query_arguments(
    query: Callable, cli_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse a built-in query's date and datetime arguments from strings.

    The query's defaults only suit the sample tables, so all are required except ``now``, which defaults to the current time.
    """
    parsers = {datetime: moment, date: date.fromisoformat}
    param_types = {
        name: param.annotation
        for name, param in signature(query).parameters.items()
        if param.annotation in parsers
    }
    raw_values = ({"now": "now"} if "now" in param_types else {}) | dict(cli_args)
    if raw_values.keys() != param_types.keys():
        raise ValueError(
            f"{query.__name__} takes {', '.join(f'--arg {name}=ISO' for name in param_types) or 'no --arg'}"
        )
    return {name: parsers[param_types[name]](text) for name, text in raw_values.items()}
