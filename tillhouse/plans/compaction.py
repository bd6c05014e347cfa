"""Small-file compaction for Parquet tables."""

import logging
import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.functions.events import fingerprint
from tillhouse.operators.upkeep import TARGET_FILE_BYTES
from tillhouse.session import temporary_settings
from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.parquet_table import ParquetTable
from tillhouse.sources.tables import Table, schema_to_ddl

log = logging.getLogger(__name__)

_PARTITIONS_PER_JOB = 256
_COMPACTION_STATS_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("row_count", "files_before", "bytes_before", "files_after")
    ]
)


class CompactionError(RuntimeError):
    """Raised when the compacted copy's rows do not match the source."""


def compact(
    table: DataFrame,
    destination: str,
    partition_by: Sequence[str] = (),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy a file-backed ``table`` to a new directory, using as few files as the target size allows.

    Each partition is coalesced to one task per output file, which avoids a shuffle. The source is not modified.
    Returns file counts and sizes per partition, but only after reading the copy back and verifying that its
    checksum and per-partition row counts match the source.
    """
    output_dir = Location(table.sparkSession, destination)
    if output_dir.exists():
        raise FileExistsError(
            f"{destination} exists; compaction only writes to a new place"
        )
    output_dir.make_folder()
    return _write_verified_copy(table, destination, partition_by, target_file_bytes)


def _write_verified_copy(
    table: DataFrame,
    destination: str,
    partition_by: Sequence[str],
    target_file_bytes: int,
) -> DataFrame:
    spark = table.sparkSession
    source_stats = _collect_partition_stats(table, partition_by, checksum=lit(0))
    report_schema = StructType(
        [*(table.schema[name] for name in partition_by), *_COMPACTION_STATS_SCHEMA]
    )
    if not source_stats:
        return create_dataframe(spark, [], report_schema)

    def coalesce_partition(key: tuple) -> DataFrame:
        conditions = (
            col(name).eqNullSafe(value) for name, value in zip(partition_by, key)
        )
        return reduce(DataFrame.where, conditions, table).coalesce(
            math.ceil(source_stats[key].bytes / target_file_bytes)
        )

    checksum = F.sum(fingerprint(*table.columns).cast("decimal(38, 0)"))
    settings = {
        # Coalesce only merges input splits, by count, so they must be evenly sized and well below the target.
        "spark.sql.files.maxPartitionBytes": str(math.ceil(target_file_bytes / 4)),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        # Spark would otherwise collapse a union of single-partition inputs into one task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    with temporary_settings(spark, settings):
        expected_checksum = _write_partitions(
            [coalesce_partition(key) for key in source_stats],
            destination,
            partition_by,
            checksum,
        )

    output_stats = _collect_partition_stats(
        spark.read.schema(table.schema).parquet(destination), partition_by, checksum
    )
    if _get_row_counts(source_stats) != _get_row_counts(
        output_stats
    ) or expected_checksum != sum(stats.checksum for stats in output_stats.values()):
        raise CompactionError(
            f"the rows in {destination} differ from those of the original"
        )
    report = [
        (*key, stats.rows, stats.files, stats.bytes, output_stats[key].files)
        for key, stats in source_stats.items()
    ]
    return create_dataframe(spark, report, report_schema)


def compact_tables(
    spark: SparkSession,
    tables: Sequence[Table],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each Parquet table in place. Call this between runs of the streams that read or write the tables.

    Returns row, file and byte counts per table. A table that fails is left unchanged and reported with its ``error``.
    """
    results = []
    for table in tables:
        try:
            if not isinstance(table, ParquetTable):
                raise ValueError(
                    f"the catalog of {table.name} compacts it; use the maintenance procedures"
                )
            partition_stats = table.rewrite_files(
                partial(_write_verified_copy, target_file_bytes=target_file_bytes)
            ).collect()
            results.append(
                (
                    table.name,
                    *(
                        sum(stats[name] for stats in partition_stats)
                        for name in _COMPACTION_STATS_SCHEMA.names
                    ),
                    None,
                )
            )
        except Exception as error:
            log.warning("compacting %s failed: %s", table.name, error)
            results.append(
                (table.name, *[None] * len(_COMPACTION_STATS_SCHEMA), str(error))
            )
    return create_dataframe(
        spark,
        results,
        f"table_name string, {schema_to_ddl(_COMPACTION_STATS_SCHEMA)}, error string",
    )


def _write_partitions(
    partitions: list[DataFrame],
    destination: str,
    partition_by: Sequence[str],
    checksum: Column,
) -> int:
    """Write partitions in batches, one job per batch, and return the row checksum observed during the writes."""
    total_checksum = 0
    for start in range(0, len(partitions), _PARTITIONS_PER_JOB):
        batch = reduce(DataFrame.union, partitions[start : start + _PARTITIONS_PER_JOB])
        observation = Observation()
        writer = batch.observe(observation, checksum.alias("checksum")).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(
            destination, "append" if start else "overwrite"
        )
        total_checksum += int(observation.get["checksum"])
    return total_checksum


def _collect_partition_stats(
    table: DataFrame, partition_by: Sequence[str], checksum: Column
) -> dict[tuple, Row]:
    """Return each partition's file count, size in bytes, row count and checksum, keyed by partition values."""
    file_stats = table.groupBy(
        *partition_by, "_metadata.file_path", "_metadata.file_size"
    ).agg(count("*").alias("rows"), checksum.alias("checksum"))
    partition_stats = file_stats.groupBy(*partition_by).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.sum("checksum").alias("checksum"),
    )
    return {
        row[: len(partition_by)]: row for row in partition_stats.collect() if row.files
    }


def _get_row_counts(partition_stats: dict[tuple, Row]) -> dict[tuple, int]:
    return {key: stats.rows for key, stats in partition_stats.items()}
