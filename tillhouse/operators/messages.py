"""Topic message parsing, event serialization and data quality audits of producer payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    from_json,
    inline,
    map_entries,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tillhouse.functions import payloads
from tillhouse.functions.money import finite_or_null
from tillhouse.operators.sequences import neighbours
from tillhouse.schemas import EVENT_SCHEMA, EVENT_FIELDS
from tillhouse.sources.scratch import materialize

POSITION_COLUMNS = ("partition_id", "msg_offset")


def with_payload_fields(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Add the raw ``schema`` fields parsed from each payload. All are null if the payload is not a JSON object."""
    text = payloads.decode(col("payload"))
    # Unpack the fields with a generator to stop Spark from duplicating the JSON parsing in downstream filters.
    parsed = (
        messages.withColumn("_parsed", payloads.parse_fields(text, schema))
        .select(
            *messages.columns,
            payloads.get_single_object(col("_parsed")).alias("_content"),
        )
        .select("*", inline(array("_content")))
    )
    if str_schema := StructType(
        [field for field in schema if isinstance(field.dataType, StringType)]
    ):
        # Re-parse the few payloads with a decimal in a string field to preserve the number's original formatting.
        needs_reparse = payloads.may_be_reformatted(
            [col(name) for name in str_schema.names]
        )
        parsed = parsed.withColumn(
            "_exact",
            when(needs_reparse, from_json(payloads.quote_numbers(text), str_schema)),
        )
        exact = {
            name: coalesce(payloads.unquote_numbers(col("_exact")[name]), name)
            for name in str_schema.names
        }
        parsed = parsed.withColumns(exact)
    return parsed.select(*messages.columns, *schema.names)


def to_bronze(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Convert messages to Bronze rows with the ``schema`` fields, ingestion and broker times, partition and offset."""
    ingested_at = current_timestamp().alias("ingested_at")
    return with_payload_fields(messages, schema).select(
        *schema.names, ingested_at, "broker_time", *POSITION_COLUMNS
    )


def to_json_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as a single-line JSON ``message``.

    Null fields are written explicitly. Non-finite prices become null because JSON cannot represent them.
    """
    event = struct(
        *(
            finite_or_null(name).alias(name) if name == "price" else name
            for name in EVENT_FIELDS
        )
    )
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return events.select(to_json(event, options).alias("message"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that cleaning would drop for having no event ID, with the raw payload and a ``reason``."""
    text = payloads.decode(col("payload"))
    reason = (
        when(col("payload").isNull() | ~text.rlike(r"\S"), "empty")
        .when(~payloads.is_json(text), "malformed")
        .when(~text.rlike(r"^\s*\{"), "not_object")
        .otherwise("missing_id")
    )
    rejected = with_payload_fields(
        messages, StructType([EVENT_SCHEMA["event_id"]])
    ).filter(col("event_id").isNull())
    return rejected.select(
        *POSITION_COLUMNS, "broker_time", reason.alias("reason"), "payload"
    )


def detect_schema_drift(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Report count, first and last occurrence, and ``schema`` conformance per top-level field and JSON type."""
    members = map_entries(payloads.get_single_object(col("parsed")))
    member = col("member")
    return (
        messages.withColumn(
            "parsed", payloads.parse_members(payloads.decode(col("payload")))
        )
        .select("broker_time", members.alias("members"))
        .select(
            "broker_time",
            explode(payloads.deduplicate_members(col("members"))).alias("member"),
        )
        .groupBy(
            payloads.member_name(member).alias("field_name"),
            payloads.member_type(member).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("expected", _is_declared(schema))
    )


def _is_declared(schema: StructType) -> Column:
    field_name = col("field_name")
    json_type = col("json_type")
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    expected_type = when(field_name.isin(numeric_fields), "number").otherwise("string")
    return field_name.isin(schema.names) & (
        (json_type == "null") | (json_type == expected_type)
    )


def find_offset_gaps(messages: DataFrame, block_size: int = 1024) -> DataFrame:
    """Find the ranges of missing offsets between messages in each topic partition.

    Offsets are first counted per block. A block with no gaps collapses into a single contiguous range, so only
    messages in blocks with gaps need to be sorted. Offsets must be unique within a partition, as in a topic.
    """
    block_keys = ["partition_id", "block"]
    offset = col("msg_offset")
    time = col("broker_time")
    range_cols = ["first", "last", "first_time", "last_time"]
    offsets = messages.select(
        "partition_id",
        expr(f"msg_offset div {block_size}").alias("block"),
        offset,
        time,
    )
    blocks = materialize(
        offsets.groupBy(*block_keys)
        .agg(
            F.min(offset),
            F.max(offset),
            min_by(time, offset),
            max_by(time, offset),
            count("*"),
        )
        .toDF(*block_keys, *range_cols, "messages")
    )
    is_contiguous = col("messages") == col("last") - col("first") + 1
    gap_blocks = materialize(blocks.filter(~is_contiguous).select(*block_keys))
    message_ranges = offsets.join(gap_blocks, block_keys, "left_semi").select(
        *block_keys, offset, offset, time, time
    )
    ranges = blocks.filter(is_contiguous).drop("messages").union(message_ranges)

    prev_offset = col("before.last")
    next_offset = col("after.first")
    adjacent_ranges = neighbours(
        ranges, ["partition_id"], range_cols, segment=expr(f"block div {block_size}")
    )
    return adjacent_ranges.filter(next_offset - 1 > prev_offset).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - 1 - prev_offset).alias("missing_count"),
        col("before.last_time").alias("time_before"),
        col("after.first_time").alias("time_after"),
    )
