"""Helpers for using datasets in a data directory as inputs to jobs that run in a scratch warehouse."""

import math

from tillhouse.sources.datasets import SCHEMAS, get_dataset_path
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamOptions

_BYTES_PER_STATE_PARTITION = 128 * 1024 * 1024


def build_drain_options(
    warehouse: Warehouse,
    stream_name: str,
    data_dir: str,
    dataset: str,
    fan_out: int = 1,
) -> StreamOptions:
    """Build options for a stream that processes all of ``dataset`` once and then stops.

    Streams can't repartition adaptively, so the state partition count is derived from the dataset size up front.
    ``fan_out`` is the number of state rows the stream produces per input row.
    """
    spark = warehouse.spark
    size_bytes = Location(spark, get_dataset_path(data_dir, dataset)).size_bytes()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes * fan_out / _BYTES_PER_STATE_PARTITION),
    )
    return StreamOptions(
        warehouse.checkpoint(stream_name), drain=True, state_partitions=num_partitions
    )


def load_as_table(warehouse: Warehouse, data_dir: str, dataset: str) -> Table:
    """Register ``dataset`` as a table, for jobs that read their input by name.

    If the dataset is missing from ``data_dir``, the returned table does not exist.
    """
    table = warehouse.table(dataset)
    location = Location(warehouse.spark, get_dataset_path(data_dir, dataset))
    if location.exists():
        table.register(location.absolute_path(), SCHEMAS[dataset])
    return table
