"""Prevent erased users' data from being re-ingested from messages still in the topic or the dead-letter table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2

from tillhouse.functions.events import has
from tillhouse.functions.times import timestamp_literal, parse_iso
from tillhouse.operators.joins import lookup


def build_erasure_records(users: DataFrame, erased_at: datetime) -> DataFrame:
    """Return a ``user_digest`` and ``erased_at`` timestamp for each ``user_id``.

    Hashing keeps the raw ID out of storage, but a guessed ID can still be checked against the digest, so protect
    these records like any other personal data.
    """
    return users.filter(has("user_id")).select(
        _digest().alias("user_digest"), timestamp_literal(erased_at).alias("erased_at")
    )


def drop_erased_rows(bronze_rows: DataFrame, erasures: DataFrame | None) -> DataFrame:
    """Drop rows that a user sent before any of their ``erasures``. Later activity from a returning user is kept.

    Uses the broker timestamp, falling back to the event timestamp. An erased user's row with neither is dropped.
    """
    if erasures is None:
        return bronze_rows
    sent_at = coalesce("broker_time", parse_iso("event_timestamp"))
    predates_erasure = coalesce(sent_at < col("_erased_at"), lit(True))
    erasure_records = erasures.select("user_digest", "erased_at").toDF(
        "_digest", "_erased_at"
    )
    return lookup(
        bronze_rows.withColumn("_digest", _digest()),
        erasure_records,
        ["_digest"],
        "anti",
        predates_erasure,
    ).drop("_digest")


def _digest() -> Column:
    return sha2("user_id", 256)
