"""Helpers for starting streaming queries: triggers, checkpoints, state store settings and idempotent writes."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.times import format_duration
from tillhouse.session import temporary_settings
from tillhouse.sources.checkpoints import Checkpoint, SourceReplacedError
from tillhouse.sources.csv_files import PurchaseFeed
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Table

DEFAULT_INTERVAL = timedelta(seconds=30)

_SOURCE_CHECK_SECONDS = 10
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_DEFAULTS = {
    # State grows with IDs, users and sessions, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each state partition holds a write buffer on its executor between batches, and large streams have many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Tracking the state row count for progress reports adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge the events of high-volume sessions locally before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_MOUNTED_DISK_DEFAULTS = {
    # On a mounted disk, the default manager spawns several shell processes for every file it commits.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    checkpoint: Checkpoint location for offsets and state. A new location reprocesses the source from the start.
    drain: Process all available data and stop, instead of running indefinitely.
    interval: Trigger interval, overriding the job's default.
    state_partitions: Number of state store partitions. It is fixed when the checkpoint is first written.
    """

    checkpoint: str
    drain: bool = False
    interval: timedelta | None = None
    state_partitions: int | None = None

    def within(self, subdir: str) -> "StreamOptions":
        """Return a copy of these options with a separate checkpoint in the subdirectory ``subdir``."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{subdir}")


StreamJob = Callable[[DataFrame, Table, StreamOptions], StreamingQuery]


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. Its ``commit`` name is the same when it is retried, and differs under a new checkpoint."""

    rows: DataFrame
    number: int
    commit: str

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` idempotently. On a retry it is still evaluated, because that updates the state store."""
        if not table.append_once(df, self.commit):
            df.write.format("noop").mode("append").save()


def require_empty_unless_resuming(options: StreamOptions, *outputs: Table) -> None:
    """Refuse a new checkpoint for tables that have rows, as the stream would publish everything a second time."""
    for table in outputs:
        if (
            table.exists()
            and Checkpoint(table.spark, options.checkpoint).is_new()
            and not table.read().isEmpty()
        ):
            raise ValueError(
                f"{table.name} has rows but {options.checkpoint} is new; give the stream a new table too"
            )


def start_append_stream(
    df: DataFrame,
    table: Table,
    options: StreamOptions,
    interval: timedelta = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each micro-batch of ``df`` to ``table`` exactly once, creating the table if needed."""
    require_empty_unless_resuming(options, table)
    table.create(df.schema)
    return start_batches(
        df, lambda batch: batch.append(table, batch.rows), options, interval
    )


def await_termination_or_source_replacement(
    query: StreamingQuery, source: Table | PurchaseFeed, wait_fn: Callable | None = None
) -> None:
    """Wait for ``query`` to terminate. If ``source`` is replaced first, stop it and raise ``SourceReplacedError``.

    ``wait_fn`` takes a timeout in seconds and returns whether to stop waiting. Defaults to ``query.awaitTermination``.
    """
    version = source.last_replacement()
    while not (wait_fn or query.awaitTermination)(_SOURCE_CHECK_SECONDS):
        if source.last_replacement() != version:
            query.stop()
            raise SourceReplacedError("the stream's source was replaced while it ran")


def start_batches(
    df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    options: StreamOptions,
    interval: timedelta = DEFAULT_INTERVAL,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch of ``df``."""
    query_id: Future[str] = Future()

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The stateful operators are already planned. Enable AQE downstream so a small batch coalesces into one file.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            batch_handler(
                MicroBatch(
                    batch_df, batch_number, f"{query_id.result()}-{batch_number:010d}"
                )
            )

    with temporary_settings(
        df.sparkSession, _get_stream_conf(df.sparkSession, options)
    ):
        query = (
            _build_stream_writer(df, options, interval)
            .outputMode(mode)
            .foreachBatch(handle_batch)
            .start()
        )
    query_id.set_result(query.id)
    return query


def _build_stream_writer(
    df: DataFrame, options: StreamOptions, default_interval: timedelta
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", options.checkpoint)
    if options.drain:
        return writer.trigger(availableNow=True)
    interval = default_interval if options.interval is None else options.interval
    return writer.trigger(processingTime=format_duration(interval))


def _get_stream_conf(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Return the session settings a query should inherit at startup. The caller's settings override the defaults."""
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_DISK_DEFAULTS if Location(spark, options.checkpoint).is_local() else {}
    )
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings
