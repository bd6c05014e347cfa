"""Load Parquet datasets from a data directory, where each is a file or directory named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.files import Location

SCHEMAS = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "bronze_events": schemas.BRONZE_SCHEMA,
    "silver_events": schemas.SILVER_SCHEMA,
    "purchase_feed": schemas.FEED_LINE_SCHEMA,
    "quality_rules": schemas.DECLARED_RULE_SCHEMA,
    "table_snapshots": schemas.SNAPSHOT_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILE_SCHEMA,
    "storage_listing": schemas.STORED_FILE_SCHEMA,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_dataset_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, get_dataset_path(data_dir, name), SCHEMAS[name])


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which may be a directory or a single file."""
    if Location(spark, path).is_file():
        # The file stream source requires a directory or glob, so convert a single file to a glob matching only it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(path)
    )
