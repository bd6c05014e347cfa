"""Access to a deployment's tables, CSV files and checkpoints."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.csv_files import CsvExport, PurchaseFeed
from tillhouse.sources.files import Location
from tillhouse.sources.iceberg_table import IcebergTable
from tillhouse.sources.parquet_table import ParquetTable
from tillhouse.sources.scratch import new_scratch_path, new_scratch_namespace
from tillhouse.sources.tables import Table

TABLE_FORMATS = (ParquetTable.format, IcebergTable.format)


class Warehouse:
    """Resolves tables in ``namespace`` and files under ``root``, which can be on any file system Spark can access.

    Jobs refer to tables by logical name. ``table_names`` maps those to the physical names used in this deployment.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "default",
        table_format: str = ParquetTable.format,
        table_names: Mapping[str, str] | None = None,
    ):
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"unknown table format {table_format!r}; choose one of {TABLE_FORMATS}"
            )
        self.spark = spark
        self.root = Location(spark, str(root)).absolute_path()
        self.namespace = namespace
        self.table_format = table_format
        self.table_names = dict(table_names or {})
        self.bronze = self.table("bronze_events")
        self.silver = self.table("silver_events")
        self.erasures = self.table("erasures")
        self.feed = PurchaseFeed(spark, f"{self.root}/feed")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), new_scratch_namespace())

    def table(self, name: str) -> Table:
        """Return the table ``name``, which may not exist yet. A name containing a dot is treated as qualified."""
        name = self.table_names.get(name, name)
        qualified_name = name if "." in name else f"{self.namespace}.{name}"
        if self.table_format == IcebergTable.format:
            return IcebergTable(self.spark, qualified_name)
        return ParquetTable(
            self.spark,
            qualified_name,
            f"{self.root}/tables/{qualified_name.replace('.', '/')}",
        )

    def export(self, name: str, schema: StructType) -> CsvExport:
        return CsvExport(self.spark, f"{self.root}/exports/{name}", schema)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}.txt"
