"""Message lineage: derive each topic message's outcome in the streaming pipeline from the messages alone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillhouse.functions.events import has, is_purchase
from tillhouse.functions.times import parse_iso, add_duration, time_bucket_start
from tillhouse.operators.gold import SALES_WINDOW
from tillhouse.operators.joins import lookup
from tillhouse.operators.messages import POSITION_COLUMNS, with_payload_fields
from tillhouse.operators.ranking import first_per_group
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.watermarks import ALLOWED_LATENESS


def trace_message_outcomes(
    messages: DataFrame,
    width: timedelta = SALES_WINDOW,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return each message's outcome, its sales window, and the partition and offset of the copy Silver retains.

    The outcome (``fate``) is the first match among ``no_id``, ``repeat``, ``not_purchase``, ``no_time``,
    ``window_open`` and ``published``. All messages are assumed to arrive in a single batch, so none are late.
    """
    schema = StructType(
        [EVENT_SCHEMA[name] for name in ("event_id", "event_type", "event_timestamp")]
    )
    exprs = is_purchase().eqNullSafe(True).alias("bought"), parse_iso(
        "event_timestamp"
    ).alias("moment")
    events = materialize(
        with_payload_fields(messages, schema).select(
            *POSITION_COLUMNS, "broker_time", "event_id", *exprs
        )
    )
    keyed = events.filter(has("event_id"))
    deduped = materialize(
        first_per_group(keyed, ["event_id"], ["broker_time", *POSITION_COLUMNS])
    )

    watermark = add_duration(
        deduped.filter("bought").select(F.max("moment")).scalar(), -allowed_lateness
    )
    is_retained = (col("partition_id") == col("kept_partition_id")) & (
        col("msg_offset") == col("kept_offset")
    )
    window_start = when(is_retained & col("bought"), time_bucket_start("moment", width))
    outcome = (
        when(~has("event_id"), "no_id")
        .when(~is_retained, "repeat")
        .when(~col("bought"), "not_purchase")
        .when(~has("moment"), "no_time")
        .when(add_duration(window_start, width) > watermark, "window_open")
        .otherwise("published")
    )
    offsets = deduped.select("event_id", *POSITION_COLUMNS).toDF(
        "event_id", "kept_partition_id", "kept_offset"
    )
    traced = lookup(keyed, offsets, ["event_id"]).unionByName(
        events.filter(~has("event_id")), allowMissingColumns=True
    )
    return traced.withColumns({"fate": outcome, "window_start": window_start}).select(
        *POSITION_COLUMNS,
        "event_id",
        "fate",
        "kept_partition_id",
        "kept_offset",
        "window_start"
    )
