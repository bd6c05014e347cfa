"""Queries that ingest, publish and audit the event topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when
from pyspark.sql.types import StructType

from tillhouse.functions.events import has
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators import messages
from tillhouse.operators.lineage import trace_message_outcomes
from tillhouse.plans.bronze import backfill, redrive_dead_letters
from tillhouse.queries.inputs import build_drain_options
from tillhouse.queries.sql_parts import (
    DETAILS,
    EVENT_TIME_EXPR,
    FIELDS,
    PARSED_MESSAGES_CTE,
    build_json_field_exprs,
)
from tillhouse.schemas import CHECKOUT_SCHEMA, EVENT_SCHEMA, EVENT_FIELDS
from tillhouse.sources.datasets import load, load_stream
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.topics import FolderTopic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.bronze import start_ingest
from tillhouse.streaming.silver import start_cleaning


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Bronze and return the table's nine event fields."""
    warehouse = Warehouse.scratch(spark)
    options = build_drain_options(warehouse, "bronze", data_dir, "topic_messages")
    start_ingest(
        load_stream(spark, data_dir, "topic_messages"), warehouse.bronze, options
    ).awaitTermination()
    return warehouse.bronze.read().select(*EVENT_FIELDS)


BRONZE_STREAM_INGEST_SQL = f"WITH {PARSED_MESSAGES_CTE} SELECT {FIELDS} FROM parsed"


def bronze_batch_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze from the stored messages and return each event with its partition and offset."""
    bronze = Warehouse.scratch(spark).bronze
    backfill(load(spark, data_dir, "topic_messages"), bronze)
    return bronze.read().select(*messages.POSITION_COLUMNS, *EVENT_FIELDS)


BRONZE_BATCH_PARSE_SQL = (
    f"WITH {PARSED_MESSAGES_CTE} SELECT partition_id, msg_offset, {FIELDS} FROM parsed"
)


def bronze_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to Bronze or a dead-letter table and return the dead letters."""
    warehouse = Warehouse.scratch(spark)
    dead_letters = warehouse.table("dead_letters")
    backfill(
        load(spark, data_dir, "topic_messages"), warehouse.bronze, rejects=dead_letters
    )
    return dead_letters.read()


BRONZE_DEAD_LETTERS_SQL = rf"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, msg_offset, broker_time,
       CASE WHEN payload IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            ELSE 'missing_id' END AS reason,
       payload
FROM parsed WHERE event_id IS NULL"""


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze, redrive repairable dead letters and return each message's outcome."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse.bronze
    dead_letters = warehouse.table("dead_letters")
    backfill(load(spark, data_dir, "topic_messages"), bronze, rejects=dead_letters)
    redrive_dead_letters(dead_letters, bronze)
    combined_df = bronze.read().unionByName(
        dead_letters.read().select(*messages.POSITION_COLUMNS, "reason"),
        allowMissingColumns=True,
    )
    outcome = (
        when(has("reason"), "dead")
        .when(has("repairs"), "recovered")
        .otherwise("ingested")
    )
    repairs = coalesce("repairs", array())
    return combined_df.select(
        *messages.POSITION_COLUMNS,
        outcome.alias("outcome"),
        repairs.alias("repairs"),
        *EVENT_FIELDS,
    )


DEAD_LETTER_REDRIVE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, letters AS (
    SELECT partition_id, msg_offset, json_array_length(doc) = 1 AS unwrapped, if(unwrapped, doc -> 0, doc) AS content
    FROM parsed WHERE event_id IS NULL
), renamed AS (
    SELECT partition_id, msg_offset, arg_min(member.value ->> '$', member.key) AS found
    FROM letters, json_each(content) AS member
    WHERE regexp_full_match(member.key, '[eE][vV][eE][nN][tT]_[iI][dD]') AND member.type <> 'NULL' GROUP BY ALL
), recovered AS (
    SELECT partition_id, msg_offset,
           if(unwrapped, ['unwrap'], []) || if(event_id IS NULL, ['rename_id'], []) AS repairs,
           coalesce(event_id, found) AS new_id, {DETAILS}
    FROM (SELECT *, {build_json_field_exprs("content")} FROM letters) LEFT JOIN renamed USING (partition_id, msg_offset)
    WHERE new_id IS NOT NULL
)
SELECT partition_id, msg_offset, 'ingested' AS outcome, []::TEXT[] AS repairs, {FIELDS}
FROM parsed WHERE event_id IS NOT NULL
UNION ALL
SELECT partition_id, msg_offset, if(new_id IS NULL, 'dead', 'recovered'), coalesce(repairs, []), new_id, {DETAILS}
FROM letters LEFT JOIN recovered USING (partition_id, msg_offset)"""


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales window each message contributes to, or the reason it was excluded."""
    return trace_message_outcomes(load(spark, data_dir, "topic_messages"))


MESSAGE_LINEAGE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, traced AS (
    SELECT partition_id, msg_offset, event_id, event_type, row_number() OVER w = 1 AS is_kept,
           if(event_id IS NULL, NULL, first(partition_id) OVER w) AS kept_partition_id,
           if(event_id IS NULL, NULL, first(msg_offset) OVER w) AS kept_offset,
           if(event_id IS NOT NULL AND is_kept AND event_type = 'purchase', {EVENT_TIME_EXPR}, NULL) AS bought_at,
           time_bucket(INTERVAL 10 MINUTE, bought_at) AS window_start
    FROM parsed WINDOW w AS (PARTITION BY event_id ORDER BY broker_time, partition_id, msg_offset)
)
SELECT partition_id, msg_offset, event_id,
       CASE WHEN event_id IS NULL THEN 'no_id' WHEN NOT is_kept THEN 'repeat'
            WHEN event_type IS DISTINCT FROM 'purchase' THEN 'not_purchase' WHEN bought_at IS NULL THEN 'no_time'
            WHEN window_start + INTERVAL 20 MINUTE > max(bought_at) OVER () THEN 'window_open'
            ELSE 'published' END AS fate,
       kept_partition_id, kept_offset, window_start
FROM traced"""


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, evolved_at: datetime = datetime(2025, 4, 18)
) -> DataFrame:
    """Backfill Bronze, adding the checkout fields at ``evolved_at``, and return rows from both schema versions."""
    bronze = Warehouse.scratch(spark).bronze
    topic_df = load(spark, data_dir, "topic_messages")
    uses_old_schema = col("broker_time") < timestamp_literal(evolved_at)
    backfill(topic_df.filter(uses_old_schema), bronze)
    backfill(
        topic_df.filter(~uses_old_schema),
        bronze,
        StructType([*EVENT_SCHEMA, *CHECKOUT_SCHEMA]),
    )
    return bronze.read().select(
        *messages.POSITION_COLUMNS, "event_id", *CHECKOUT_SCHEMA.names
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, msg_offset, event_id,
       CASE WHEN broker_time >= '2025-04-18' THEN doc ->> '$.coupon_code' END AS coupon_code,
       CASE WHEN broker_time >= '2025-04-18' AND json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.quantity' AS BIGINT) END AS quantity
FROM parsed"""


def checkpoint_loss_replay(
    spark: SparkSession, data_dir: str, lost_at: datetime = datetime(2025, 4, 18)
) -> DataFrame:
    """Stream until ``lost_at``, replay the topic with a new Bronze checkpoint and return row counts after each run."""
    warehouse = Warehouse.scratch(spark)
    topic_df = load_stream(spark, data_dir, "topic_messages")
    bronze = warehouse.bronze
    silver = warehouse.silver
    row_counts = []
    for run_no, input_df in enumerate(
        [topic_df.filter(col("broker_time") < timestamp_literal(lost_at)), topic_df],
        start=1,
    ):
        bronze_options = build_drain_options(
            warehouse, f"bronze_{run_no}", data_dir, "topic_messages"
        )
        start_ingest(input_df, bronze, bronze_options).awaitTermination()
        silver_options = build_drain_options(
            warehouse, "silver", data_dir, "topic_messages"
        )
        start_cleaning(
            bronze.stream(silver_options.checkpoint), silver, silver_options
        ).awaitTermination()
        row_counts.append((run_no, bronze.read().count(), silver.read().count()))
    return create_dataframe(
        spark, row_counts, "run_no int, bronze_rows bigint, silver_rows bigint"
    )


CHECKPOINT_LOSS_REPLAY_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, early AS (SELECT * FROM parsed WHERE broker_time < '2025-04-18')
SELECT 1 AS run_no, count(*) AS bronze_rows, count(DISTINCT event_id) AS silver_rows FROM early
UNION ALL
SELECT 2, count(*), count(DISTINCT event_id) FROM (FROM early UNION ALL FROM parsed)"""


def event_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Bronze to a file-based topic as JSON, then read back each ``message`` with its parsed fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish(messages.to_json_messages(load(spark, data_dir, "bronze_events")))
    return messages.with_payload_fields(topic.read()).select(
        col("payload").cast("string").alias("message"), *EVENT_FIELDS
    )


PUBLISHED_FIELDS_SQL = """
SELECT * EXCLUDE (ingested_at) REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM bronze_events"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that producers send, flagging those that don't match the event schema."""
    return messages.detect_schema_drift(load(spark, data_dir, "topic_messages"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, members AS (
    SELECT broker_time, member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
    FROM documents, json_each(doc) AS member WHERE json_type(doc) = 'OBJECT'
)
SELECT field_name, json_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field_name IN {EVENT_FIELDS}
       AND json_type IN ('null', if(field_name = 'price', 'number', 'string')) AS expected
FROM members GROUP BY field_name, json_type"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offset ranges that were never consumed, e.g. because retention purged messages during downtime."""
    return messages.find_offset_gaps(load(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT partition_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing_count,
       lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM topic_messages WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing_count > 0"""
