"""Repairs for dead-letter records that hold an intact event in an incorrectly structured payload."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    current_timestamp,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions import payloads
from tillhouse.functions.events import has
from tillhouse.operators.messages import POSITION_COLUMNS, with_payload_fields
from tillhouse.schemas import EVENT_SCHEMA

UNWRAP, RENAME_ID = REPAIRS = ("unwrap", "rename_id")

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"


def repair_dead_letters(
    dead_letters: DataFrame,
    repairs: Collection[str] = REPAIRS,
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Return a Bronze row for each dead letter that has an event ID after ``repairs``, listing the repairs applied.

    ``unwrap`` extracts the object from a single-element JSON array. ``rename_id`` then fills a missing ID from a key
    that matches ``event_id`` case-insensitively. If several keys match, the lexicographically smallest is used.
    """
    if unknown := set(repairs) - set(REPAIRS):
        raise ValueError(f"unknown repairs {sorted(unknown)}; choose from {REPAIRS}")
    text = payloads.decode(col("payload"))
    needs_unwrap = lit(UNWRAP in repairs) & text.rlike(_JSON_ARRAY_PATTERN)
    payload = when(
        needs_unwrap, regexp_extract(text, _JSON_ARRAY_PATTERN, 1).cast("binary")
    ).otherwise(col("payload"))
    unwrapped = dead_letters.select(
        *POSITION_COLUMNS,
        "broker_time",
        needs_unwrap.alias(UNWRAP),
        payload.alias("payload"),
    )

    needs_id = (
        lit(RENAME_ID in repairs)
        & ~has("event_id")
        & text.rlike(r"^\s*\{")
        & payloads.is_json(text)
    )
    parsed = with_payload_fields(unwrapped, schema).withColumn(
        "_found", when(needs_id, _extract_misnamed_id(text))
    )
    applied_repairs = array_compact(
        array(when(col(UNWRAP), UNWRAP), when(has("_found"), RENAME_ID))
    )
    return (
        parsed.withColumns(
            {
                "event_id": coalesce("event_id", "_found"),
                "ingested_at": current_timestamp(),
            }
        )
        .filter(has("event_id"))
        .select(
            *schema.names,
            "ingested_at",
            "broker_time",
            *POSITION_COLUMNS,
            applied_repairs.alias("repairs"),
        )
    )


def _extract_misnamed_id(text: Column) -> Column:
    id_members = F.filter(
        payloads.parse_members_as_strings(text),
        lambda member: member.key.rlike(r"(?i)\Aevent_id\z"),
    )
    non_null_members = F.filter(
        payloads.deduplicate_members(id_members),
        lambda member: member.value.isNotNull(),
    )
    return array_min(non_null_members)["value"]
