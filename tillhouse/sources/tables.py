"""Base class for catalog tables and the write operations used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.literal import create_dataframe


class UnreadableTableError(LookupError):
    """Raised when a job's input table is missing or can't be read."""


def schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def to_sql_literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table(ABC):
    """A catalog table that supports one writer at a time. Subclasses implement writes for their storage format."""

    format: str

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        self._require()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_previous(self) -> DataFrame | None:
        """Return the previous table version, if the format retains it until the next overwrite."""
        return None

    def stream(self, checkpoint: str, **options: str) -> DataFrame:
        """Return a stream of appended rows for the query that tracks its progress in ``checkpoint``.

        The query never reads a row twice: it skips compacted files and fails if the table was overwritten.
        ``options`` are passed to the reader, for example to limit the micro-batch size.
        """
        self._require()
        return self.spark.readStream.options(**options).table(self.name)

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create the table and its namespace if they are missing."""
        if not self.exists():
            self.replace(create_dataframe(self.spark, [], schema), partition_by)

    def add_columns(self, columns: StructType) -> None:
        """Add any missing ``columns`` without rewriting files. Existing rows return null for the new columns."""
        existing_columns = self.read().columns
        missing_fields = StructType(
            [field for field in columns if field.name not in existing_columns]
        )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({schema_to_ddl(missing_fields)})"
            )

    @abstractmethod
    def last_replacement(self) -> str:
        """Return a token that changes whenever existing rows are overwritten."""

    @abstractmethod
    def last_load(self) -> str:
        """Return a token that changes whenever rows are written by any method other than :meth:`append_once`."""

    @abstractmethod
    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from it. A failure leaves the table unchanged."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""

    @abstractmethod
    def append_once(self, df: DataFrame, commit: str) -> bool:
        """Append ``df`` exactly once, using ``commit`` as the idempotency key. Return whether it was appended."""

    @abstractmethod
    def read_commit(self, commit: str) -> DataFrame | None:
        """Return the rows that :meth:`append_once` wrote for ``commit``, unless they have since been compacted."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of all other partitions untouched."""

    @abstractmethod
    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys`` using null-safe equality. ``df`` must have one row per key."""

    def _require(self) -> None:
        if not self.exists():
            raise UnreadableTableError(f"table {self.name} does not exist")


def read_first_existing(*candidates: Table) -> DataFrame:
    """Read the first of ``candidates`` that exists. Useful for tables that have been renamed."""
    for table in candidates:
        try:
            if table.exists():
                return table.read()
        except AnalysisException as error:
            raise UnreadableTableError(
                f"table {table.name} can't be read: {error}"
            ) from error
    raise UnreadableTableError(
        f"none of these tables exists: {', '.join(table.name for table in candidates)}"
    )
