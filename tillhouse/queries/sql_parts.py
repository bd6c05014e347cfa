"""DuckDB SQL fragments shared across queries."""

from tillhouse.schemas import EVENT_DETAIL_FIELDS, EVENT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
DETAILS = ", ".join(EVENT_DETAIL_FIELDS)
DETAILS_SORT_KEYS = ", ".join(f"{name} NULLS FIRST" for name in EVENT_DETAIL_FIELDS)
REVENUE_EXPR = (
    "coalesce(sum(price) FILTER (isfinite(price) AND event_type = 'purchase'), 0)"
)

EVENT_TIME_EXPR = r"""
CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[\d:.]+(Z|[+-][\d:]+)?)?')
     THEN try_cast(event_timestamp AS TIMESTAMPTZ) END"""

PURCHASES_CTE = (
    "purchases AS (SELECT * FROM silver_events WHERE event_type = 'purchase')"
)
TIMESTAMPED_PURCHASES_CTE = """
purchases AS (SELECT * FROM silver_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL)"""

CLEANED_EVENTS_CTE = f"""
first_arrivals AS (
    SELECT {FIELDS} FROM bronze_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, {DETAILS_SORT_KEYS}) = 1
), cleaned AS (
    SELECT * REPLACE ({EVENT_TIME_EXPR} AS event_timestamp, coalesce(price, 0) AS price) FROM first_arrivals
)"""

# DuckDB evaluates isnan against Parquet statistics, which exclude NaN, so check the string representation instead.
PRICE_IS_NAN_EXPR = "(price::TEXT LIKE '%nan')"

IS_VALID_EXPR = f"""
event_id IS NOT NULL AND event_timestamp IS NOT NULL AND price >= 0 AND NOT {PRICE_IS_NAN_EXPR}
AND coalesce(event_type IN ('view_item', 'add_to_cart', 'purchase'), true)"""


def build_json_field_exprs(json_col: str) -> str:
    """Build the SELECT expressions that extract the nine event fields from ``json_col``."""
    price_is_numeric = (
        f"json_type({json_col}, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    string_exprs = [
        f"{json_col} ->> '$.{name}' AS {name}"
        for name in EVENT_FIELDS
        if name != "price"
    ]
    return ", ".join(
        [
            *string_exprs,
            f"CASE WHEN {price_is_numeric} THEN ({json_col} ->> '$.price')::DOUBLE END AS price",
        ]
    )


PARSED_MESSAGES_CTE = f"""
texts AS (SELECT *, try(decode(payload)) AS body FROM topic_messages),
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM texts),
parsed AS (SELECT *, {build_json_field_exprs("doc")} FROM documents)"""

FEED_CTE = r"""
cells AS (
    SELECT list_transform(
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda raw: nullif(if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"'), raw), '')
    ) AS cell
    FROM purchase_feed WHERE regexp_matches(csv_line, '\S')
), feed AS (
    SELECT cell[1] AS event_timestamp, cell[2] AS category,
           CASE WHEN isfinite(try_cast(cell[3] AS DOUBLE)) THEN cell[3]::DOUBLE END AS price, cell[4] AS user_id
    FROM cells
)"""
