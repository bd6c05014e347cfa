"""Plain Parquet tables registered in the session catalog."""

import json
import math
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.events import is_in_null_safe
from tillhouse.operators.joins import lookup
from tillhouse.session import temporary_settings
from tillhouse.sources.batches import BatchFolder
from tillhouse.sources.checkpoints import Checkpoint
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table, schema_to_ddl, to_sql_literal

_BLUE, _GREEN = "blue", "green"


class _Layout(NamedTuple):
    path: str
    partition_by: str | None
    external: bool
    reads_subfolders: bool


class ParquetTable(Table):
    """An external table that alternates between blue and green subdirectories of ``folder``.

    An overwrite writes to the standby directory and then points the catalog at it, so readers never see partially
    written files and storage is bounded at two copies. If the table is partitioned or its schema changes, it must be
    dropped and re-registered, and is briefly missing from the catalog.

    A small history file alongside the data holds a token each for the last overwrite, load and compaction,
    plus the last compacted batch ID of each stream.
    """

    format = "parquet"

    def __init__(self, spark: SparkSession, name: str, folder: str):
        super().__init__(spark, name)
        self.folder = Location(spark, folder)

    def exists(self) -> bool:
        return super().exists() or self._register_stored_files()

    def register(
        self, path: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Register the files in ``path`` in the catalog under this table's name, without copying them."""
        namespace = self.name.rpartition(".")[0]
        parent = self.folder.path.rpartition("/")[0]
        if namespace:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(parent)}"
            )
        layout = (
            f"PARTITIONED BY (`{partition_by}`)"
            if partition_by
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        columns = schema_to_ddl(schema)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet {layout} LOCATION {to_sql_literal(path)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def stream(self, checkpoint: str, **options: str) -> DataFrame:
        consumer = Checkpoint(self.spark, checkpoint)
        history = self._history(self._layout().path).read_note()
        initial_history = consumer.bind(self.name, history)
        checkpoint_path = consumer.folder.absolute_path()
        (
            self.folder
            / f"_followers/{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path)}"
        ).write_text(checkpoint_path)
        if history.get("merged"):
            # Skip files compacted after the stream first started: they contain only rows it has already read.
            options["pathGlobFilter"] = (
                f"{{batch-*,part-*,merged-{initial_history['merged']}-*}}"
            )
        return super().stream(checkpoint, **options)

    def last_replacement(self) -> str:
        return self._history(self._layout().path).read_note().get("replaced", "")

    def last_load(self) -> str:
        return self._history(self._layout().path).read_note().get("loaded", "")

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        active = self._layout() if self.exists() else None
        standby = self._spare(active)
        _build_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        ).parquet(standby.path, "overwrite")
        self._record(standby.path, "replaced", "loaded")
        self._switch(active, standby, df, partition_by)

    def append(self, df: DataFrame) -> None:
        active = self._layout()
        self._record(active.path, "loaded")
        _build_writer(df, active.partition_by).parquet(active.path, "append")
        if active.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def append_once(self, df: DataFrame, commit: str) -> bool:
        active = self._layout()
        if not active.reads_subfolders:
            raise ValueError(
                f"{self.name} must be unpartitioned, with recursiveFileLookup, to take whole batches"
            )
        stream_id, batch_id = _parse_commit_id(commit)
        if batch_id <= self._history(active.path).read_note().get("batches", {}).get(
            stream_id, -1
        ):
            return False
        return self._batches(active).add_once(commit, df.write.parquet)

    def read_commit(self, commit: str) -> DataFrame | None:
        paths = self._batches(self._layout()).paths(commit)
        return (
            self.spark.read.schema(self.spark.table(self.name).schema).parquet(*paths)
            if paths
            else None
        )

    def replace_partitions(self, df: DataFrame) -> None:
        active = self._partitioned_layout()
        self._record(active.path, "replaced", "loaded")
        _build_writer(df, active.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(active.path, "overwrite")
        self.spark.catalog.recoverPartitions(self.name)

    def read_previous(self) -> DataFrame | None:
        standby = self._spare(self._layout())
        return (
            self.spark.read.schema(self.read().schema).parquet(standby.path)
            if standby.exists()
            else None
        )

    def rewrite_files(
        self, copy_fn: Callable[[DataFrame, str, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Rewrite the data files with ``copy_fn``, switch the table to them and return ``copy_fn``'s report.

        ``copy_fn`` receives the data, standby path and partition columns, and must write and verify the new files.
        The rows are unchanged, so this doesn't count as an overwrite: streaming writers and consumers must be paused,
        but can resume afterwards. Raises ``RuntimeError`` if a consumer has not caught up.
        """
        active, token = self._layout(), uuid.uuid4().hex
        batches = self._batches(active)
        history = self._history(active.path).read_note()
        standby = self._spare(active)
        batches.finish_interrupted()
        df = self.read()
        paths = sorted(df.inputFiles())
        self._require_followers_caught_up(paths, history)

        # A new session treats a directory with _SUCCESS as the table, so defer the marker until the copy is verified.
        with temporary_settings(
            self.spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ):
            report_df = copy_fn(
                df, standby.path, [active.partition_by] if active.partition_by else []
            )
        if sorted(self.read().inputFiles()) != paths:
            raise RuntimeError(
                f"{self.name} was written to while it was being compacted"
            )
        if not report_df.isEmpty():
            _prefix_files(standby, f"merged-{token}-")
            commits = filter(None, map(batches.commit_of, paths))
            compacted = [
                *history.get("batches", {}).items(),
                *map(_parse_commit_id, commits),
            ]
            self._history(standby.path).write_note(
                history | {"merged": token, "batches": dict(sorted(compacted))}
            )
            (standby / "_SUCCESS").write_text("")
            self._switch(active, standby, df, active.partition_by)
        return report_df

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by rewriting the affected partitions. ``keys`` must determine the partition value."""
        partition_col = self._partitioned_layout().partition_by
        with materialized(df, self.spark) as updates_df:
            partitions = [
                value
                for (value,) in updates_df.select(partition_col).distinct().collect()
            ]
            if partitions:
                unchanged_df = lookup(
                    self.read().filter(is_in_null_safe(partition_col, partitions)),
                    updates_df.select(*keys),
                    keys,
                    "left_anti",
                )
                self.replace_partitions(unchanged_df.unionByName(updates_df))

    def _history(self, path: str) -> Location:
        return Location(self.spark, f"{path}/_history.json")

    def _record(self, path: str, *events: str) -> None:
        history_file = self._history(path)
        history_file.write_note(
            history_file.read_note() | dict.fromkeys(events, uuid.uuid4().hex)
        )

    def _batches(self, active: _Layout) -> BatchFolder:
        folder = Location(self.spark, active.path)
        if (folder / "_spark_metadata").exists():
            raise ValueError(
                f"{self.name} belongs to Spark's file sink, which would hide any other files"
            )
        return BatchFolder(folder, ".parquet")

    def _spare(self, active: _Layout | None) -> Location:
        if active and not active.external:
            raise ValueError(
                f"{self.name} is not an external table; its files are not ours to replace"
            )
        return self.folder / (
            _GREEN if active and active.path.endswith(f"/{_BLUE}") else _BLUE
        )

    def _switch(
        self,
        active: _Layout | None,
        standby: Location,
        df: DataFrame,
        partition_by: str | None,
    ) -> None:
        if (
            active
            and not (active.partition_by or partition_by)
            and self.spark.table(self.name).dtypes == df.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(standby.path)}"
            )
            return
        if active:
            self.spark.sql(f"DROP TABLE {self.name}")
        self.register(standby.path, df.schema, partition_by)

    def _require_followers_caught_up(self, paths: Sequence[str], history: dict) -> None:
        registry = self.folder / "_followers"
        for consumer in (
            Checkpoint(self.spark, (registry / name).read_text())
            for name in registry.names("*")
        ):
            initial_history = consumer.source()
            # Ignore checkpoints that were deleted or are bound to an earlier table version: they can't resume anyway.
            if initial_history.get("replaced") == history.get("replaced", ""):
                required = [
                    p
                    for p in paths
                    if not re.search(
                        rf"/merged-(?!{initial_history['merged']}-)[^/]*$", p
                    )
                ]
                if not consumer.has_processed(required):
                    raise RuntimeError(
                        f"the stream at {consumer.folder.path} has not caught up with {self.name}"
                    )

    def _layout(self) -> _Layout:
        self._require()
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if self._is_superseded(metadata["location"]):
            self.spark.sql(f"DROP TABLE {self.name}")
            return self._layout()
        partition_by, *extra_partition_cols = metadata.get("partition_columns") or [
            None
        ]
        if extra_partition_cols or metadata.get("provider", "").lower() != self.format:
            raise ValueError(
                f"{self.name} must be a Parquet table with at most one partition column to be written"
            )
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        recursive_lookup = options.get("recursivefilelookup") == "true"
        return _Layout(
            metadata["location"],
            partition_by,
            metadata["type"] == "EXTERNAL",
            recursive_lookup,
        )

    def _finished_at(self) -> dict[str, int]:
        """Return the time of the last successful write to each of the blue and green directories."""
        markers = {
            subdir: self.folder / f"{subdir}/_SUCCESS" for subdir in (_BLUE, _GREEN)
        }
        return {
            subdir: marker.modified_millis()
            for subdir, marker in markers.items()
            if marker.exists()
        }

    def _is_superseded(self, path: str) -> bool:
        """Return whether a session with a separate metastore has written a newer version to the other directory."""
        commit_times = self._finished_at()
        return commit_times.get(path.rpartition("/")[2], math.inf) < max(
            commit_times.values(), default=0
        )

    def _partitioned_layout(self) -> _Layout:
        active = self._layout()
        if not active.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        return active

    def _register_stored_files(self) -> bool:
        """Re-register the table from storage when it is missing from the catalog, as happens without a metastore."""
        commit_times = self._finished_at()
        if not commit_times:
            return False
        active_dir = self.folder / max(commit_times, key=commit_times.get)
        partition_by = next(
            (name.partition("=")[0] for name in active_dir.names("*=*")), None
        )
        try:
            stored_df = self.spark.read.parquet(
                active_dir.path, mergeSchema=True, recursiveFileLookup=not partition_by
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        self.register(active_dir.path, stored_df.schema, partition_by)
        return True


def _build_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    if not partition_by:
        return df.write
    # Rebalancing coalesces a small partition into one file and splits a large one across multiple tasks.
    return df.hint("rebalance", partition_by).write.partitionBy(partition_by)


def _parse_commit_id(commit: str) -> tuple[str, int]:
    stream_id, _, batch_id = commit.rpartition("-")
    return (
        (stream_id, int(batch_id))
        if stream_id and batch_id.isdecimal()
        else (commit, 0)
    )


def _prefix_files(folder: Location, prefix: str) -> None:
    for name in folder.names("part-*"):
        (folder / name).move_to(folder / f"{prefix}{name}")
    for partition in folder.names("*=*"):
        _prefix_files(folder / partition, prefix)
