"""The CSV files that the dashboard reads: the live purchase feed and the Gold exports."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    lit,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.batches import BatchFolder
from tillhouse.sources.checkpoints import Checkpoint
from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.tables import schema_to_ddl

# RFC 4180 quoting, with whitespace preserved. Nulls and empty strings are both written as an empty field.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# The feed encodes embedded line breaks as a rarely used escape character plus a letter, and escapes that character too.
_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
_ESCAPE_SEQUENCES = {
    _ESCAPE_CHAR: f"{_ESCAPE_CHAR}e",
    "\n": f"{_ESCAPE_CHAR}n",
    "\r": f"{_ESCAPE_CHAR}r",
}


class PurchaseFeed:
    """Headerless CSV with exactly one line per purchase. A missing feed is treated as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def append_once(self, purchases_df: DataFrame, commit: str) -> bool:
        """Append a batch unless it is empty or already committed, and return whether it was appended."""

        def write_unless_empty(path: str) -> bool:
            observation = Observation()
            _to_csv_lines(purchases_df).observe(
                observation, count("*").alias("lines")
            ).write.text(path)
            return observation.get["lines"] > 0

        return BatchFolder(Location(self.spark, self.path), ".csv").add_once(
            commit, write_unless_empty
        )

    def replace(self, purchases_df: DataFrame) -> None:
        """Overwrite the feed with ``purchases_df``."""
        _to_csv_lines(purchases_df).write.mode("overwrite").text(self.path)
        self._history().write_note({"replaced": uuid.uuid4().hex})

    def last_replacement(self) -> str:
        """Return a token that changes whenever the feed is replaced."""
        return self._history().read_note().get("replaced", "")

    def read(self) -> DataFrame:
        """Read the feed and parse each record with the feed schema."""
        schema_ddl = lit(schema_to_ddl(schemas.FEED_SCHEMA))
        return self.lines().select(
            inline(array(from_csv("csv_line", schema_ddl, {"escape": '"'})))
        )

    def lines(self) -> DataFrame:
        """Read one ``csv_line`` record per stored line, so a truncated line cannot corrupt other records."""
        if not self.exists():
            return create_dataframe(self.spark, [], "csv_line string")
        return _to_csv_records(
            self.spark.read.text(self.path, recursiveFileLookup=True)
        )

    def stream_lines(self, checkpoint: str, **options: str) -> DataFrame:
        """Bind ``checkpoint`` to this feed and stream its ``csv_line`` records as batches are appended."""
        Location(self.spark, self.path).make_folder()
        Checkpoint(self.spark, checkpoint).bind(self.path, self._history().read_note())
        return _to_csv_records(
            self.spark.readStream.options(**options).text(
                self.path, recursiveFileLookup=True
            )
        )

    def _history(self) -> Location:
        return Location(self.spark, self.path) / "_history.json"


def _to_csv_lines(purchases_df: DataFrame) -> DataFrame:
    line = to_csv(struct(*schemas.FEED_SCHEMA.names), _CSV_OPTIONS)
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        line = F.replace(line, lit(character), lit(escape_sequence))
    return purchases_df.select(line.alias("value"))


def _to_csv_records(lines_df: DataFrame) -> DataFrame:
    record = col("value")
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        record = F.replace(record, lit(escape_sequence), lit(character))
    return lines_df.select(record.alias("csv_line"))


class CsvExport:
    """A directory of CSV files with headers. A missing export is treated as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.options(**_CSV_OPTIONS).csv(
            self.path, "overwrite", header=True
        )

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.options(**_CSV_OPTIONS)
        return reader.csv(
            self.path,
            self.schema,
            header=True,
            multiLine=True,
            recursiveFileLookup=True,
        )
