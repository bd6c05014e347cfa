"""Small synthetic test tables with a high proportion of edge cases.

Values have low cardinality and timestamps come from a coarse grid, so ties, duplicates, nulls and boundary values
are frequent. The corrupt payloads and feed lines are also synthetic.
"""

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.times import DAY, EPOCH, HOUR, MINUTE
from tillhouse.operators.upkeep import MIB
from tillhouse.schemas import (
    DECLARED_RULE_SCHEMA,
    EVENT_TYPES,
    MESSAGE_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from tillhouse.sources.datasets import SCHEMAS, get_dataset_path

ONE_MICROSECOND = timedelta(microseconds=1)

RULES = [
    ("plain", "event_id", "not_null", None, None, None),
    ("plain", "processed_at", "not_null", None, None, None),
    ("sets", "platform", "in_set", ["web", None, ""], None, None),
    ("sets", "platform", "in_set", None, None, None),
    ("bounds", "price", "between", None, 0.0, 19.99),
    ("bounds", "price", "between", None, None, None),
    ("unusable", "price", "in_set", ["0.0"], None, None),
    ("unusable", "category", "between", None, 0.0, None),
    ("unusable", "Price", "not_null", None, None, None),
    ("unusable", "price", "NOT_NULL", None, None, None),
    ("unusable", "price", "not_null", None, None, None),
]


def write_tables(output_dir: Path, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            get_dataset_path(output_dir, name),
        )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    silver_rows = _with_duplicates(
        rng, [_random_silver_row(rng) for _ in range(1200)] + _flash_sale_rows(rng)
    )
    snapshots = _snapshots(rng)
    table_dirs = ("a/t", "a/t/u", "A/t", "b", "gone")
    paths = [
        f"warehouse/{table_dir}/data/{n} é.parquet"
        for table_dir in table_dirs
        for n in range(14)
    ]
    write_tables(
        output_dir,
        silver_events=silver_rows,
        bronze_events=_with_duplicates(
            rng, [_random_bronze_row(rng) for _ in range(600)]
        ),
        topic_messages=[
            _random_message(rng, partition, offset)
            for partition in range(3)
            for offset in _random_offsets(rng)
        ],
        purchase_feed=[
            {"line_no": n, "csv_line": _random_feed_line(rng, row)}
            for n, row in enumerate(silver_rows[:700])
        ],
        quality_rules=[
            dict(zip(DECLARED_RULE_SCHEMA.names, (n, *rule)))
            for n, rule in enumerate(RULES)
        ],
        table_snapshots=snapshots,
        snapshot_files=_with_duplicates(
            rng, _random_snapshot_files(rng, snapshots, paths)
        ),
        storage_listing=[
            _random_stored_file(rng, path)
            for path in [*rng.sample(paths, 67), "stray", "warehouse/b"]
        ],
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random, start: datetime, day_offsets: list[int]) -> datetime:
    minutes = rng.choice([0, 0, 10, 30, 50, 60, 90, 120, 720, 1430])
    return (
        start
        + rng.choice(day_offsets) * DAY
        + minutes * MINUTE
        + rng.choice([0, 0, 0, 0, 1, -1, 250_000]) * ONE_MICROSECOND
    )


def _random_event(rng: Random, start: datetime, day_offsets: list[int]) -> dict:
    edge_case_timestamp = rng.choice(
        [None, EPOCH, EPOCH - HOUR, EPOCH - ONE_MICROSECOND]
    )
    return {
        "event_id": rng.choice(
            ["", "E1", *(f"e{rng.randrange(400)}" for _ in range(20))]
        ),
        "event_timestamp": (
            _random_timestamp(rng, start, day_offsets)
            if rng.random() < 0.92
            else edge_case_timestamp
        ),
        "user_id": rng.choice(
            [
                None,
                "",
                "U00000001",
                "u1",
                "u1",
                "u1",
                "U1",
                " u1",
                f"u{rng.randrange(30)}",
            ]
        ),
        "session_id": rng.choice(
            [None, "", *["s1"] * 3, f"s{rng.randrange(9)}", f"s{rng.randrange(200)}"]
        ),
        "event_type": rng.choice([*EVENT_TYPES * 4, None, "", "Purchase"]),
        "product_id": rng.choice(
            [None, "", "p1", "p1", "P1", "￮", "🎁", f"p{rng.randrange(25)}"]
        ),
        "category": rng.choice(
            [
                None,
                "",
                "Books",
                "Books",
                "Home",
                " Home",
                'a,"b"',
                "é",
                "é",
                "#\\",
                '"',
            ]
        ),
        "price": rng.choice(
            [0.0, 0.1, 0.2, 19.99, 19.99, 19.99, -19.99, 2500.0, math.nan, math.inf]
        ),
        "platform": rng.choice([None, "", "web", "ios", "Web"]),
    }


def _random_silver_row(rng: Random) -> dict:
    start = datetime(2025, 3, 3, tzinfo=UTC)
    event = _random_event(rng, start, [*range(3, 13), 20, 21, 26, 27])
    return event | {"processed_at": _random_timestamp(rng, start, [6, 7, 20, 21, 27])}


def _flash_sale_rows(rng: Random) -> list[dict]:
    sale_fields = {
        "event_type": "purchase",
        "category": None,
        "event_timestamp": datetime(2025, 3, 13, 5, tzinfo=UTC),
    }
    return [_random_silver_row(rng) | sale_fields for _ in range(90)]


def _to_raw_event(rng: Random, event: dict) -> dict:
    timestamp = event["event_timestamp"]
    raw_timestamps = [
        None,
        "",
        "soon",
        "1743437502",
        "2025",
        "10:00:00",
        "2025-02-30T10:00:00Z",
        "2025-04-01T25:00:00Z",
    ]
    if timestamp:
        ist_timestamp = timestamp.astimezone(timezone(5.5 * HOUR)).isoformat()
        raw_timestamps = [
            timestamp.isoformat().replace("+00:00", "Z"),
            ist_timestamp,
            str(timestamp.replace(tzinfo=None)),
        ]
    null_fields = {name: None for name in ("event_id", "price") if rng.random() < 0.1}
    return event | {"event_timestamp": rng.choice(raw_timestamps)} | null_fields


def _random_bronze_row(rng: Random) -> dict:
    start = datetime(2025, 3, 30, tzinfo=UTC)
    event = _to_raw_event(rng, _random_event(rng, start, [-2, -1, 0, 2, 3, 6, 7]))
    return event | {"ingested_at": start + rng.choice([0, 0, 1, 24, 72]) * HOUR}


def _random_offsets(rng: Random) -> list[int]:
    start_offset = rng.choice([0, 4060, 2**40])
    return [
        start_offset + delta
        for delta in (*range(100), 9000, 20_000)
        if rng.random() < 0.9
    ]


def _random_message(rng: Random, partition: int, offset: int) -> dict:
    start = datetime(2025, 4, 17, tzinfo=UTC)
    event = _to_raw_event(rng, _random_event(rng, start, [0, 1]))
    event["price"] = rng.choice([None, 3, 19.99, 19.99, -2.5, "12.5", True, {"net": 1}])
    event |= rng.choice(
        [
            {},
            {},
            {},
            {"event_id": 7},
            {"category": [1, {"b": False}]},
            {"Event_ID": "x"},
        ]
    )
    event |= {
        "quantity": rng.choice([1, "2", 2.5, 2**63, None]),
        "coupon_code": rng.choice(['A"\\', 15, None]),
    }
    fields = rng.sample(list(event.items()), len(event) - rng.choice([0, 0, 1]))
    body = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5).encode()
    malformed_payloads = [
        None,
        b"",
        b" \n",
        b"\xff" + body,
        body[:-1],
        body + b" x",
        body * 2,
    ]
    non_event_payloads = [b"[%s]" % body, b"7", b"null", b"{}"]
    payload = (
        body
        if rng.random() < 0.8
        else rng.choice(malformed_payloads + non_event_payloads)
    )
    return dict(
        zip(
            MESSAGE_SCHEMA.names,
            (partition, offset, _random_timestamp(rng, start, [0, 1]), payload),
        )
    )


def _random_feed_line(rng: Random, row: dict) -> str:
    timestamp = row["event_timestamp"] and row["event_timestamp"].replace(tzinfo=None)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [timestamp, row["category"], row["price"], row["user_id"]]
    )
    csv_line = buffer.getvalue()
    return rng.choice(
        [
            *[csv_line] * 6,
            "",
            " \t",
            csv_line + ",extra",
            csv_line[: rng.randrange(len(csv_line))],
        ]
    )


def _snapshots(rng: Random) -> list[dict]:
    snapshot_ids = rng.sample(range(-500, 500), 120)
    rows, latest_by_table = [], {}
    for n, snapshot_id in enumerate(snapshot_ids):
        table = rng.choice(
            ["a.t", "a.t", "a.t", "a.t.u", "A.t", "b" if n < 30 else "it's"]
        )
        parent_id = (
            latest_by_table.get(table)
            if rng.random() < 0.9
            else rng.choice([None, 9999, *rng.sample(snapshot_ids, 6)])
        )
        committed_at = datetime(2025, 4, 18, tzinfo=UTC) + n // 4 * 2 * HOUR
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "table_name": table,
                "parent_id": parent_id,
                "committed_at": committed_at,
                "commit_type": rng.choice(["append", "replace"]),
            }
        )
        latest_by_table[table] = snapshot_id
    return rows


def _random_file_size(rng: Random) -> int:
    return rng.choice([0, 1, MIB, MIB, 200 * MIB, 256 * MIB, 384 * MIB - 1, 384 * MIB])


def _random_snapshot_files(
    rng: Random, snapshots: list[dict], paths: list[str]
) -> list[dict]:
    candidate_paths = rng.sample(paths, 45)
    return [
        dict(
            zip(
                SNAPSHOT_FILE_SCHEMA.names,
                (snapshot_id, path, _random_file_size(rng), rng.randrange(5)),
            )
        )
        for n, snapshot_id in enumerate(
            [7777, *(row["snapshot_id"] for row in snapshots)]
        )
        for path in rng.choices(
            candidate_paths[n // 4 : n // 4 + 14], k=rng.choice([0, 9, 14, 14])
        )
    ]


def _random_stored_file(rng: Random, path: str) -> dict:
    modified_at = datetime(2025, 4, 18, tzinfo=UTC) + rng.choice(
        [-DAY, -ONE_MICROSECOND, timedelta(0), DAY]
    )
    return {
        "file_path": path,
        "size_bytes": _random_file_size(rng),
        "modified_at": modified_at,
    }
