"""Domain constants and explicit schemas for all input and output datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Known event types, product categories and client platforms.
VIEW = "view_item"
CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, PURCHASE)
CATEGORIES = ("Electronics", "Apparel", "Home", "Books", "Beauty")
PLATFORMS = ("web", "ios", "android")

_TEXT = StringType()
_NUMBER = DoubleType()
_COUNT = LongType()
_TIME = TimestampType()


def _schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend ``base`` with nullable ``columns``; an existing column keeps its position and takes the new type."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EVENT_SCHEMA = _schema(
    event_id=_TEXT,
    event_timestamp=_TEXT,
    user_id=_TEXT,
    session_id=_TEXT,
    event_type=_TEXT,
    product_id=_TEXT,
    category=_TEXT,
    price=_NUMBER,
    platform=_TEXT,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
EVENT_DETAIL_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")
CHECKOUT_SCHEMA = _schema(coupon_code=_TEXT, quantity=_COUNT)

MESSAGE_SCHEMA = _schema(
    partition_id=_COUNT, msg_offset=_COUNT, broker_time=_TIME, payload=BinaryType()
)
BRONZE_SCHEMA = _schema(EVENT_SCHEMA, ingested_at=_TIME)
SILVER_SCHEMA = _schema(EVENT_SCHEMA, event_timestamp=_TIME, processed_at=_TIME)

FEED_SCHEMA = _schema(
    event_timestamp=_TEXT, category=_TEXT, price=_NUMBER, user_id=_TEXT
)
FEED_LINE_SCHEMA = _schema(line_no=_COUNT, csv_line=_TEXT)

CATEGORY_SALES_SCHEMA = _schema(
    hour_start=_TIME,
    hour_end=_TIME,
    category=_TEXT,
    total_revenue=_NUMBER,
    total_transactions=_COUNT,
    unique_buyers=_COUNT,
)
PRODUCT_SALES_SCHEMA = _schema(
    product_id=_TEXT, category=_TEXT, total_revenue=_NUMBER, units_sold=_COUNT
)
USER_STATS_SCHEMA = _schema(
    user_id=_TEXT, total_spend=_NUMBER, purchase_count=_COUNT, session_count=_COUNT
)

DECLARED_RULE_SCHEMA = _schema(
    rule_id=_COUNT,
    suite_name=_TEXT,
    field_name=_TEXT,
    rule_kind=_TEXT,
    value_set=ArrayType(_TEXT),
    min_value=_NUMBER,
    max_value=_NUMBER,
)

SNAPSHOT_SCHEMA = _schema(
    snapshot_id=_COUNT,
    table_name=_TEXT,
    parent_id=_COUNT,
    committed_at=_TIME,
    commit_type=_TEXT,
)
SNAPSHOT_FILE_SCHEMA = _schema(
    snapshot_id=_COUNT, file_path=_TEXT, size_bytes=_COUNT, record_count=_COUNT
)
STORED_FILE_SCHEMA = _schema(file_path=_TEXT, size_bytes=_COUNT, modified_at=_TIME)
