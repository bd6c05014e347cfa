"""Builders for test events, and a file-based source for streaming them."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import BRONZE_SCHEMA, EVENT_FIELDS, SILVER_SCHEMA
from tillhouse.sources.datasets import read_parquet_stream
from tillhouse.sources.literal import create_dataframe


def at(clock: str, day: int = 1) -> datetime:
    """Return the UTC timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d}T{clock}").replace(tzinfo=UTC)


def event(
    event_id: str | None = "e", clock: str | None = "10:00", day: int = 1, **fields
) -> dict:
    """Build a Silver row that defaults to a purchase, with ``fields`` overriding the defaults."""
    defaults = {
        "event_id": event_id,
        "event_timestamp": clock and at(clock, day),
        "user_id": "u",
        "session_id": "s",
        "event_type": "purchase",
        "product_id": "p",
        "category": "Books",
        "price": 10.0,
        "platform": "web",
        "processed_at": at("23:00", day),
    }
    return defaults | fields


def bronze_row(
    event_id: str | None = "e", clock: str = "10:00", day: int = 1, **fields
) -> dict:
    """Build a Bronze row, with ``fields`` overriding the defaults."""
    bronze_fields = {
        "event_timestamp": at(clock, day).isoformat(),
        "ingested_at": at("23:00", day),
    }
    return event(event_id) | bronze_fields | fields


def message(offset: int, payload: dict | bytes | None, partition: int = 0) -> dict:
    """Build a topic message whose payload is a JSON-encoded Bronze row or the given raw bytes."""
    if isinstance(payload, dict):
        payload = json.dumps({name: payload[name] for name in EVENT_FIELDS}).encode()
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "broker_time": at("23:00"),
        "payload": payload,
    }


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return create_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, SILVER_SCHEMA, *rows)


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, *rows)


class FileStreamSource:
    """A streaming source to which a test adds one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        folder.mkdir()
        self._folder = folder
        self._schema = to_arrow_schema(schema)
        self._numbers = count()
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def send(self, *rows: dict) -> None:
        staging_path = self._folder / ".sending"
        pq.write_table(pa.Table.from_pylist(list(rows), self._schema), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
