"""Event topic sources. Each returns ``partition_id``, ``msg_offset``, ``broker_time`` and ``payload`` columns."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse import schemas
from tillhouse.sources.datasets import read_parquet_stream
from tillhouse.sources.files import Location, write_once


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from its earliest offset. The Kafka connector must be on Spark's classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self._subscription()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each ``message`` without a key. Fails unless all in-sync replicas acknowledge every message."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }
        messages_df.select(col("message").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def _subscription(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        col("partition").cast("long"), "offset", "timestamp", "value"
    ).toDF(*schemas.MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class ArchivedTopic:
    """Messages archived as Parquet with their topic partition and offset."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path, schemas.MESSAGE_SCHEMA, **self.options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line. Offsets are null and ``broker_time`` is the file's mtime."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return _from_lines(self.spark.read.text(self.path, recursiveFileLookup=True))

    def stream(self) -> DataFrame:
        return _from_lines(
            self.spark.readStream.options(**self.options).text(
                self.path, recursiveFileLookup=True
            )
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Write each ``message`` as a line. The output becomes visible only after its row count is verified."""

        def write_and_verify(path: str) -> None:
            observation = Observation()
            messages_df.select("message").observe(
                observation, count("*").alias("messages")
            ).write.text(path)
            row_count = self.spark.read.text(path).count()
            if row_count != observation.get["messages"]:
                raise OSError(
                    f"sent {observation.get['messages']} messages to {self.path}, but {row_count} were stored"
                )

        write_once(Location(self.spark, self.path), uuid.uuid4().hex, write_and_verify)


def _from_lines(df: DataFrame) -> DataFrame:
    null_long = lit(None).cast("long")
    return df.select(
        null_long,
        null_long,
        "_metadata.file_modification_time",
        col("value").cast("binary"),
    ).toDF(*schemas.MESSAGE_SCHEMA.names)
