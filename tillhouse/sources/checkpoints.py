"""Inspect streaming checkpoints and validate them against their source table or feed."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, substring_index

from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe


class SourceReplacedError(RuntimeError):
    """Raised when a stream's source was rebuilt, so resuming from its checkpoint would double-count events."""


class Checkpoint:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def is_new(self) -> bool:
        return not (self.folder / "offsets").names("[0-9]*")

    def source(self) -> dict:
        """Return the source history recorded when the stream first started."""
        return (self.folder / "source.json").read_note()

    def bind(self, source_name: str, history: dict) -> dict:
        """Tie a new checkpoint to its source's ``history``, and refuse an old one if the source was replaced since."""
        initial_history = self.source()
        if not initial_history or self.is_new():
            initial_history = {
                key: history.get(key, "") for key in ("replaced", "merged")
            }
            (self.folder / "source.json").write_note(initial_history)
        if initial_history["replaced"] != history.get("replaced", ""):
            raise SourceReplacedError(
                f"{source_name} was replaced after the stream at {self.folder.path} began to read it; "
                "give the stream a new checkpoint and a new output table"
            )
        return initial_history

    def has_processed(self, paths: Sequence[str]) -> bool:
        """Return whether every file in ``paths`` was processed by a committed micro-batch."""
        last_batch_id = max(
            map(int, (self.folder / "commits").names("*[0-9]")), default=None
        )
        if last_batch_id is None or not paths:
            return not paths
        file_name = substring_index("path", "/", -1)
        source_log_df = self.spark.read.json(
            (self.folder / "sources/*").path, "path string, batchId long"
        )
        expected_df = create_dataframe(
            self.spark, [(path,) for path in paths], "path string"
        ).select(file_name)
        return expected_df.subtract(
            source_log_df.filter(col("batchId") <= last_batch_id).select(file_name)
        ).isEmpty()
