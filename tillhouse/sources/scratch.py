"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_settings
from tillhouse.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

_ROWS_PER_FILE = 50_000
# Each process writes its scratch data to its own subdirectory of the checkpoint directory.
_PROCESS_FOLDER = f"tillhouse-{uuid.uuid4().hex}"
_PROCESS_NAMESPACE_PREFIX = f"scratch_{uuid.uuid4().hex}_"


def _get_configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _require_local_mode(spark: SparkSession) -> None:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )


def set_default_folder(spark: SparkSession, path: str) -> None:
    """Use ``path`` as the checkpoint directory if none is configured. A local default requires local mode."""
    if not _get_configured_folder(spark):
        if Location(spark, path).is_local():
            _require_local_mode(spark)
        spark.sparkContext.setCheckpointDir(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    if not _get_configured_folder(spark):
        _require_local_mode(spark)
        temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        set_default_folder(spark, Path(temp_dir).as_uri())
    return _get_configured_folder(spark).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_namespace() -> str:
    """Return a unique namespace name for scratch tables."""
    return f"{_PROCESS_NAMESPACE_PREFIX}{uuid.uuid4().hex}"


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch files and namespaces, invalidating any DataFrames that still read from them."""
    for (namespace,) in spark.sql(
        f"SHOW NAMESPACES LIKE '{_PROCESS_NAMESPACE_PREFIX}*'"
    ).collect():
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    Location(spark, f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}").remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage and replaces Spark's size estimate with the actual size, which Spark then uses to
    decide whether the DataFrame is small enough to broadcast.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "step"), rows.sparkSession
    )


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the result in the ``spark`` session and delete its files on exit."""
    path = new_scratch_path(spark, "step")
    try:
        yield _write_and_read(rows, path, spark)
    finally:
        Location(spark, path).remove()


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose intermediate results are all deleted on exit.

    A materialized result no longer needs its shuffle files, so within the block they are cleaned up after each write.
    """
    scratch_dir = Location(spark, new_scratch_path(spark, "steps"))
    try:
        with temporary_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda rows: _write_and_read(
                rows, (scratch_dir / uuid.uuid4().hex).path, spark
            )
    finally:
        scratch_dir.remove()


def limit_output_files(materializer: Materializer, max_rows: int) -> Materializer:
    """Wrap ``materializer`` to limit the output file count for results of up to roughly ``max_rows`` rows.

    This avoids writing many small files when the session's shuffle partitions are sized for much more data.
    """

    def repartition_and_materialize(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        num_files = max(
            math.ceil(max_rows / _ROWS_PER_FILE), spark.sparkContext.defaultParallelism
        )
        is_overpartitioned = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) > 10 * num_files
        )
        return materializer(rows.repartition(num_files) if is_overpartitioned else rows)

    return repartition_and_materialize


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across multiple writes and unpersist on exit. Lost blocks are recomputed."""
    # Without this setting the cache, and therefore each write, would have one partition per shuffle partition.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
