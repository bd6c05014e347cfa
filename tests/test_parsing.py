"""Parsing of timestamps, JSON payloads and CSV feed lines. All malformed input here is synthetic."""

import json
import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.builders import at, event, make_df, message, make_silver_df
from tests.compare import records, sorted_rows
from tillhouse.functions.money import dollar_text, money_sum
from tillhouse.functions.times import (
    HOUR,
    parse_iso,
    parse_utc_text,
    time_bucket_start,
    utc_date,
    utc_text,
)
from tillhouse.operators import messages
from tillhouse.operators.dashboard import parse_feed
from tillhouse.operators.silver import clean
from tillhouse.schemas import CHECKOUT_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from tillhouse.sources.literal import create_dataframe


def evaluate_on_inputs(spark, function, inputs, data_type="string") -> dict:
    df = create_dataframe(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(sorted_rows(df.select("value", function("value").alias("result"))))


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        *(message(offset, payload) for offset, payload in enumerate(payloads)),
    )


def test_parse_iso_accepts_supported_formats(spark):
    expected = {
        "2025-03-01T10:01:02.250000Z": at("10:01:02.25"),
        "2025-03-01T23:30:00-05:00": at("04:30", day=2),
        "2025-03-01T10:00:00+0530": at("04:30"),
        "2025-03-09 02:30:00": at("02:30", day=9),
        "2025-03-01T10:01+01": at("09:01"),
        "2025-03-01 10:01": at("10:01"),
        "2025-03-01": at("00:00"),
    }
    assert evaluate_on_inputs(spark, parse_iso, expected) == expected


def test_parse_iso_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "now",
        "2025",
        "123456",
        "10:00:00",
        "01.03.2025 10:00",
        "2025-02-30",
        "2025-03-01T25:00:00Z",
    ]
    assert evaluate_on_inputs(spark, parse_iso, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_timestamps_floor_to_utc_hour_and_day_including_pre_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    hours = evaluate_on_inputs(
        spark,
        lambda value: time_bucket_start(value, HOUR),
        [pre_epoch, at("11:00")],
        "timestamp",
    )
    assert hours == {
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC),
        at("11:00"): at("11:00"),
    }
    days = evaluate_on_inputs(spark, utc_date, [pre_epoch, at("00:00")], "timestamp")
    assert days == {pre_epoch: date(1969, 12, 31), at("00:00"): date(2025, 3, 1)}


def test_feed_timestamps_round_trip(spark):
    expected_strings = {
        at("10:01:02.25"): "2025-03-01 10:01:02.25",
        at("02:30", day=9): "2025-03-09 02:30:00",
    }
    assert (
        evaluate_on_inputs(spark, utc_text, expected_strings, "timestamp")
        == expected_strings
    )
    expected_timestamps = {
        text: timestamp for timestamp, text in expected_strings.items()
    } | {"2025-03-01 10:01": None}
    assert (
        evaluate_on_inputs(spark, parse_utc_text, expected_timestamps)
        == expected_timestamps
    )


def test_money_sum_is_exact_and_preserves_sub_cent_precision(spark):
    assert spark.range(100_003).agg(money_sum(lit(0.1))).first()[0] == 10_000.3
    edge_cases_df = create_dataframe(
        spark, [(math.nan,), (-math.inf,), (None,), (0.001,), (0.004,)], "price double"
    )
    assert edge_cases_df.agg(money_sum("price")).first()[0] == 0.005
    assert edge_cases_df.limit(0).agg(money_sum("price")).first()[0] == 0.0


def test_dollar_text(spark):
    expected = {1234.5: "$1,234.50", -5.0: "$-5.00", 0.0: "$0.00"}
    assert evaluate_on_inputs(spark, dollar_text, expected, "double") == expected


def test_payload_fields(spark):
    all_nulls = (None, None, None)
    expected = {
        b' {"price": 3, "event_id": 7, "other": 1} ': ("7", 3.0, None),
        b'{"price": "12.5", "quantity": 2, "event_id": "\\u00e9"}': ("é", None, 2),
        b'{"price": "NaN", "quantity": 9223372036854775808, "event_id": ""}': (
            "",
            None,
            None,
        ),
        b'{"event_id": {"b": [1, true], "a": null}, "quantity": 2.0}': (
            '{"b":[1,true],"a":null}',
            None,
            None,
        ),
        b'{"Event_ID": "a"}': all_nulls,
        b'{"event_id": "a", "price": 1': all_nulls,
        b'{"event_id": "a", "price": NaN}': all_nulls,
        b'{"event_id": "a"}, {"event_id": "b"}': all_nulls,
        b'{"event_id": "a"}]': all_nulls,
        b'{"event_id":"a"},{"__end_of_payload__":true}]} junk': all_nulls,
        b'{"event_id": "\xff"}': all_nulls,
        b"{'event_id': 'a'}": all_nulls,
        b'[{"event_id": "a"}]': all_nulls,
    }
    parsed_df = messages.with_payload_fields(
        make_messages_df(spark, expected), StructType([*EVENT_SCHEMA, *CHECKOUT_SCHEMA])
    )
    assert {
        row["payload"]: (row["event_id"], row["price"], row["quantity"])
        for row in records(parsed_df)
    } == expected


def test_numbers_in_string_fields_preserve_original_format(spark):
    numbers = [
        "1743437502.25",
        "12345678.5",
        "0.12345678901234567890123",
        "1.50",
        "1e3",
        "-0",
        "1E+999",
        "-2.5e-07",
    ]
    expected = {
        f'{{"user_id": "1.0 \\"2", "price": 1.50, "event_id": {text}}}'.encode(): text
        for text in numbers
    }
    expected[
        b'{"event_id": [1.10, {"3.0": "4.0"}], "price": 15e-1, "user_id": "1.0 \\"2"}'
    ] = '[1.10,{"3.0":"4.0"}]'
    parsed_df = messages.with_payload_fields(make_messages_df(spark, expected))
    assert dict(sorted_rows(parsed_df.select("payload", "event_id"))) == expected
    assert set(sorted_rows(parsed_df.select("user_id", "price"))) == {('1.0 "2', 1.5)}


def test_mutated_payload_validation_matches_strict_json_parser(spark):
    valid_payload = b'{"user_id": "u\\"\\u00e9", "category": [1, {"a": null}], "price": -1.5e1, "x": ["y"], "event_id": "e"}'
    positions = range(len(valid_payload) + 1)
    mutated_payloads = (
        {valid_payload[:i] for i in positions}
        | {valid_payload[i:] for i in positions}
        | {valid_payload[:i] + valid_payload[i + 1 :] for i in positions}
    )
    for injected_byte in b'"\\,:]}\n':
        mutated_payloads |= {
            valid_payload[:i]
            + bytes([injected_byte])
            + valid_payload[i + num_replaced :]
            for i in positions
            for num_replaced in (0, 1)
        }

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    messages_df = make_messages_df(spark, mutated_payloads)
    valid_objects = set(filter(is_json_object, mutated_payloads))
    parsed_df = messages.with_payload_fields(messages_df).filter(
        "coalesce(event_id, user_id) IS NOT NULL"
    )
    assert {row["payload"] for row in records(parsed_df)} == valid_objects
    rejected_df = messages.dead_letters(messages_df).filter("reason <> 'missing_id'")
    assert {
        row["payload"] for row in records(rejected_df)
    } == mutated_payloads - valid_objects
    field_count = sum(
        row["messages"] for row in records(messages.detect_schema_drift(messages_df))
    )
    assert field_count == sum(len(json.loads(payload)) for payload in valid_objects)


def test_dead_letter_reasons(spark):
    expected = {
        None: "empty",
        b" \r\n": "empty",
        b"\xff": "malformed",
        b"1 2": "malformed",
        b"1, 2": "malformed",
        b'{"event_id": "a",}': "malformed",
        b"null": "not_object",
        b'"{}"': "not_object",
        b"[]": "not_object",
        b' {"event_id": null}': "missing_id",
        b'{"nested": {"event_id": "a"}}': "missing_id",
    }
    valid_payloads = [b'{"event_id": ""}', b'{"event_id": 0, "price": []}']
    dead_letters_df = messages.dead_letters(
        make_messages_df(spark, [*expected, *valid_payloads])
    )
    assert dict(sorted_rows(dead_letters_df.select("payload", "reason"))) == expected


def test_schema_drift_uses_last_duplicate_key_and_handles_long_strings(spark):
    long_text = b'\\"x' * 100_000
    payloads = [
        b'{"price": 1, "deep": {"a": 1, "a": 2}, "price": "1"}',
        b'{"debug": "%s", "": "[", "price": -1}' % long_text,
    ]
    drift_df = messages.detect_schema_drift(make_messages_df(spark, payloads))
    assert sorted_rows(
        drift_df.select("field_name", "json_type", "messages", "expected")
    ) == [
        ("", "string", 1, False),
        ("debug", "string", 1, False),
        ("deep", "object", 1, False),
        ("price", "number", 1, True),
        ("price", "string", 1, False),
    ]


def test_silver_events_round_trip_through_json_and_cleaning(spark):
    events_df = make_silver_df(
        spark,
        event("a", "10:00:00.123456", category="two\nlines"),
        event("b", None, user_id=None),
    )
    payloads_df = messages.to_json_messages(events_df).select(
        col("message").cast("binary").alias("payload")
    )
    assert sorted_rows(clean(messages.with_payload_fields(payloads_df))) == sorted_rows(
        events_df.drop("processed_at")
    )


def test_parse_feed_handles_malformed_csv_lines(spark):
    lines = [
        '1,"a,""b""",5,u,extra',
        '2,"cut, off',
        '3,"',
        "4, a ,1d,",
        "5,,Infinity",
        '6,"",-.5e1,\\',
        '7,"a,"',
    ]
    feed_df = parse_feed(
        create_dataframe(
            spark, [(line,) for line in (*lines, " ", "")], "csv_line string"
        )
    )
    assert sorted(sorted_rows(feed_df)) == [
        ("1", 'a,"b"', 5.0, "u"),
        ("2", "cut, off", None, None),
        ("3", None, None, None),
        ("4", " a ", None, None),
        ("5", None, None, None),
        ("6", None, -5.0, "\\"),
        ("7", "a,", None, None),
    ]
