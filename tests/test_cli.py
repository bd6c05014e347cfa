"""End-to-end CLI tests, from file-based message ingestion to the dashboard."""

import uuid

import pytest

from tests.builders import message, bronze_row
from tillhouse.cli import main
from tillhouse.schemas import DECLARED_RULE_SCHEMA
from tillhouse.session import temporary_settings
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs a CLI command against an isolated warehouse and returns its exit code."""
    warehouse_args = [
        "--root",
        str(tmp_path / "shop"),
        "--namespace",
        f"shop_{uuid.uuid4().hex}",
    ]
    timezone_conf = {
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")
    }
    with temporary_settings(spark, timezone_conf):
        yield lambda *args: main([*map(str, args), *warehouse_args])


@pytest.fixture
def send(tmp_path):
    """Return a function that writes events to a file-based topic and returns the CLI options to read it."""
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()

    def write_events(*events: dict) -> list:
        (topic_dir / uuid.uuid4().hex).write_bytes(
            b"\n".join(message(0, event)["payload"] for event in events)
        )
        return ["--folder", topic_dir]

    return write_events


def test_batch_command_exit_codes_reflect_check_results(run, send, capsys):
    assert run("check-silver") == 1
    assert run("stream-bronze", "--drain", *send(bronze_row("a", price=1234.5))) == 0
    for command in (
        "refresh-all",
        "check-silver",
        "validate-gold",
        "verify-bronze",
        "freshness",
        "preview-sales",
    ):
        assert run(command) == 0
    assert run("event-types", "2025-03-01") == 0
    assert "1234.5" in capsys.readouterr().out

    assert run("stream-bronze", "--drain", *send(bronze_row("b", price=-1.0))) == 0
    assert [
        run(command) for command in ("refresh-all", "check-silver", "validate-gold")
    ] == [1, 1, 1]
    assert run("refresh-all", "--quarantine") == 0


def test_incremental_commands_share_silver_table(run, awkward_dir, tmp_path):
    archive_args = ["--archive", f"{awkward_dir}/topic_messages.parquet"]
    assert (
        run(
            "backfill-bronze",
            *archive_args,
            "--dead-letters",
            "--extra-fields",
            "quantity bigint",
        )
        == 0
    )
    assert (
        run("redrive-letters", "--repairs", "unwrap")
        == run("rebuild-silver", "--by-day")
        == 0
    )
    assert (
        run("merge-silver")
        == run("correct-silver")
        == run("backfill-days", "2025-04-17", "2025-04-17")
        == 0
    )
    assert (
        run("update-gold")
        == run("update-gold", "--since", "2025-04-18")
        == run("publish-gold")
        == 0
    )
    assert (
        run(
            "publish-events",
            "--source",
            "silver_events",
            "--folder",
            tmp_path / "replayed",
        )
        == 0
    )
    assert list((tmp_path / "replayed").glob("*/*.txt"))


def test_streaming_commands_update_dashboard(run, send, capsys):
    assert (
        run(
            "stream-all",
            "--drain",
            *send(bronze_row("a", price=1000.0), bronze_row("a")),
        )
        == 0
    )
    assert (
        run(
            "stream-bronze",
            "--drain",
            *send(bronze_row("a"), bronze_row("b", price=1224.5)),
        )
        == 0
    )
    for name in (
        "silver",
        "gold",
        "dedup",
        "quality",
        "totals",
        "users",
        "trending",
        "sessions",
        "conversions",
    ):
        assert run(f"stream-{name}", "--drain", "--state-partitions", 1) == 0
    assert run("audit-sales") == run("show-dashboard") == 0
    assert "$1,234.50" in capsys.readouterr().out

    assert (
        run("compact-tables", "bronze_events", "silver_events", "gold_window_sales")
        == 0
    )
    assert run("compact-tables", "missing") == 1
    assert [
        run("rebuild-silver"),
        run("stream-users", "--drain"),
        run("stream-gold", "--drain"),
    ] == [0, 0, 1]
    assert run("show-spend") == 0 and "1234.5|" in capsys.readouterr().out
    assert (
        run("erase-users", "--last-seen-before", "2999-01-01", "--also", "user_spend")
        == run("show-dashboard")
        == 0
    )
    assert "$0.00" in capsys.readouterr().out


def test_rebased_sales_exclude_erased_user_after_replay(run, send, spark, tmp_path):
    stream_args = ["--drain", "--state-partitions", 1]
    assert (
        run(
            "stream-all",
            *stream_args,
            *send(
                bronze_row("a", user_id="gone"),
                bronze_row("b", "11:00", user_id="gone"),
            ),
        )
        == 0
    )
    assert run("erase-users", "--last-seen-before", "2999-01-01") == 0
    topic_args = send(bronze_row("c", price=4.0), bronze_row("d", "12:00"))
    assert (
        run(
            "stream-bronze",
            *stream_args,
            *topic_args,
            "--checkpoint",
            tmp_path / "replay",
        )
        == run("rebuild-silver")
        == 0
    )
    assert run("stream-gold", *stream_args, "--rebase") == 0
    (namespace_dir,) = (tmp_path / "shop" / "tables").iterdir()
    sales_df = (
        Warehouse(spark, tmp_path / "shop", namespace_dir.name)
        .table("gold_window_sales")
        .read()
    )
    assert [row.total_revenue for row in sales_df.collect()] == [4.0]


def test_maintenance_commands_fail_for_corrupt_tables_and_catalogs_without_procedures(
    run, awkward_dir, capsys
):
    assert run("plan-maintenance", awkward_dir, "no.such", "--now", "2025-04-21") == 1
    assert run("maintain", "silver_events") == 1
    assert "skipped" in capsys.readouterr().out


def test_compacts_partitioned_directory(run, spark, tmp_path):
    spark.range(40, numPartitions=4).selectExpr(
        "id", "id % 2 AS a", "id div 20 AS b"
    ).write.parquet(str(tmp_path / "small"), partitionBy=["a", "b"])
    assert (
        run(
            "compact",
            tmp_path / "small",
            tmp_path / "large",
            "--partition-by",
            "a",
            "b",
        )
        == 0
    )
    assert len(list((tmp_path / "large").glob("a=*/b=*/*.parquet"))) == 4


def test_declared_rules_override_default_rules(run, send, spark, tmp_path):
    rules = Warehouse(spark, tmp_path / "rules", "declared").table("rules")
    assert (
        run("stream-bronze", "--drain", *send(bronze_row(price=-1.0)))
        == run("rebuild-silver")
        == 0
    )
    for min_price, exit_code in [(-5.0, 0), (0.0, 1)]:
        rules.replace(
            create_dataframe(
                spark,
                [(1, "refunds", "price", "between", None, min_price, None)],
                DECLARED_RULE_SCHEMA,
            )
        )
        assert run("check-silver", "--rules", rules.name) == exit_code


def test_query_writes_results_to_output_directory(run, spark, awkward_dir, tmp_path):
    assert (
        run("query", "gold_top_users", awkward_dir, "--output", tmp_path / "result")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_query_requires_date_arguments_and_uses_system_clock(
    run, spark, awkward_dir, tmp_path
):
    assert run("query", "bronze_type_distribution", awkward_dir) == 1
    for name, *args in (
        ["bronze_type_distribution", "--arg", "day=1999-01-01"],
        ["snapshot_retention_plan"],
    ):
        assert run("query", name, awkward_dir, "--output", tmp_path / name, *args) == 0
    assert spark.read.parquet(str(tmp_path / "bronze_type_distribution")).isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "snapshot_retention_plan"))
        .filter("verdict = 'recent'")
        .isEmpty()
    )
