"""Replay historical data as a stream, one period at a time, to backtest streaming jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.datasets import read_parquet_stream
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import new_scratch_path


class ReplayDataset:
    """A copy of ``rows`` staged in shared scratch storage, partitioned by the non-null integer ``period``."""

    def __init__(self, rows: DataFrame, period: Column):
        spark = rows.sparkSession
        replay_dir = Location(spark, new_scratch_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._released = replay_dir / "released"
        self._released.make_folder()
        rows.withColumn("period", period.cast("long")).write.partitionBy(
            "period"
        ).parquet(self._waiting.path)
        self.stream = read_parquet_stream(spark, self._released.path, rows.schema)

    def periods(self) -> list[int]:
        """Return the unreleased periods in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self._waiting.names("period=*")
        )

    def release(self, period: int) -> None:
        """Atomically move one period's files into the source directory of :attr:`stream`."""
        (self._waiting / f"period={period}").move_to(self._released / str(period))

    def play(self, query: StreamingQuery, periods: Iterable[int]) -> None:
        """Replay each period as one micro-batch of the running ``query``, then stop the query."""
        try:
            for period in periods:
                self.release(period)
                # Wait twice: a trigger that listed files just before the release could end the first wait early.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
