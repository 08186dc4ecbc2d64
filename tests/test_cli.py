"""Test the CLI with synthetic messages."""

import os
import signal
import threading
import time

import pytest

from cartwake import cli
from cartwake.jobs.dashboard import get_dashboard_table, read_panel
from cartwake.queries import discover_queries
from cartwake.schema import ORDER, VIEW
from cartwake.streaming.ingest import Ingest
from tests.builders import Event, append_input_file, at, message_rows, payload


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def home(warehouse):
    return "--warehouse", warehouse.root


def test_pipeline_end_to_end_from_publish_to_dashboard(run, home, tmp_path):
    rows = [
        (event_type, "u1", "s1", "SKU-1", 1204.5, at("10:00"))
        for event_type in (VIEW, ORDER, "PAGE_VIEW")
    ]
    events_path = append_input_file(tmp_path, "sent_events", rows)
    topic_args = ("--topic", tmp_path / "topic")
    assert "Sent 3 " in run("publish", "--events", events_path, *topic_args)
    assert "Stored 2 messages and skipped 1" in run("ingest", *home, *topic_args)
    assert "Recovered 1 " in run("redrive", *home)
    assert "Inserted 0 " in run("replay", *home, *topic_args)
    assert "files_after" in run("compact", *home)
    assert "2025-05-01" in run("stage", *home)
    assert "100.0" in run("build", *home)
    assert "false" not in run("check", *home)
    assert "|3 " in run("sql", "SELECT count(*) FROM staging.stg_events", *home)
    assert "$1,204.50" in run("dashboard", *home, "--as-of", "2025-05-01T12:00")
    assert run("live", "live_visits", *home) == run("show", "live_visits", *home)
    assert "total_visitors" in run("show", "fct_conversion_funnel", *home)
    assert "landing/version=2\n" in run("superseded", "landing", *home)


def test_storefront_prints_kpis_and_erase_removes_user(spark, run, home, tmp_path):
    events_path = append_input_file(
        tmp_path, "sent_events", [(VIEW, "u1", "s1", "SKU-1", 1.0, at("10:00"))]
    )
    output = run(
        "storefront", *home, "--events", events_path, "--topic", tmp_path / "topic"
    )
    assert "Sent 1 messages, stored 1" in output and "0.0% of visitors" in output
    output = run("erase", *home, "--users", events_path, status=cli.CHECKS_FAILED)
    assert "To finish" in output and "landing/version=2\n" in output
    assert "u1" not in run("show", "landing", *home)


def test_publish_with_checkpoint_sends_only_new_files(run, tmp_path):
    events_path = append_input_file(tmp_path, "sent_events", [(None,) * 6] * 2)
    args = (
        "--events",
        events_path,
        "--topic",
        tmp_path / "topic",
        "--checkpoint",
        tmp_path / "sent",
    )
    assert [run("publish", *args) for _ in range(2)] == [
        "Sent 2 messages\n",
        "Sent 0 messages\n",
    ]


def test_resume_backfill_and_merge_load_warehouse(run, home, tmp_path):
    topic_path = append_input_file(
        tmp_path, "topic_messages", message_rows([payload()] * 2, first=4710)
    )
    commits_path = append_input_file(
        tmp_path, "offset_commits", [("export", 0, 4711, at("10:00"))]
    )
    output = run(
        "resume",
        *home,
        "--topic",
        topic_path,
        "--commits",
        commits_path,
        "--group",
        "export"
    )
    assert output.count("4711") == 2
    assert "4712" in run("lag", *home, "--topic", topic_path, "--group", "export")

    partition_dir = tmp_path / "files" / "file_date=2025-04-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "events.jsonl").write_text(payload())
    assert "2025-04-01" in run("backfill", *home, "--files", partition_dir.parent)

    events_path = append_input_file(
        tmp_path, "event_history", [Event(event_type=ORDER)]
    )
    assert "inserted" in run(
        "merge", *home, "--events", events_path, "--increment", "2025-05-01"
    )


def test_learn_stores_predictions_and_quality_metrics(run, home, tmp_path):
    events_path = append_input_file(tmp_path, "event_history", [Event()])
    run(
        "learn",
        "traffic_forecast",
        *home,
        "--events",
        events_path,
        "--cutoff",
        "2025-05-05"
    )
    assert "mean_error" in run("show", "traffic_forecast_quality", *home)
    assert "page_view" in run("show", "traffic_forecast_predictions", *home)


def test_failed_checks_set_exit_status(run, home, tmp_path):
    topic_path = append_input_file(
        tmp_path, "topic_messages", message_rows([payload(sku=None)])
    )
    assert "false" in run("run", *home, "--topic", topic_path, status=cli.CHECKS_FAILED)
    assert "false" in run("check", *home, status=cli.CHECKS_FAILED)


def test_missing_prerequisites_are_reported(run, home):
    assert "Run the ingest first" in run("dashboard", *home, status=cli.CANNOT_RUN)
    assert "needs a --topic" in run(
        "live", "live_reject_rates", *home, status=cli.CANNOT_RUN
    )


def test_ingest_follow_mode_stops_gracefully_on_sigterm(run, home, tmp_path, warehouse):
    def stop_after_first_batch():
        while not Ingest(warehouse).counts().stored:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    topic_path = append_input_file(
        tmp_path, "topic_messages", message_rows([payload(), None])
    )
    threading.Thread(target=stop_after_first_batch, daemon=True).start()
    output = run("ingest", *home, "--topic", topic_path, "--follow", "--every", 0.2)
    assert "Stored 1 messages and skipped 1" in output


def test_storefront_follow_mode_refreshes_kpis_until_sigterm(
    run, home, tmp_path, warehouse
):
    row = (VIEW, "u1", "s1", "SKU-1", 1.0, at("10:00"))
    events_path = append_input_file(tmp_path, "sent_events", [row])

    def wait_for_event_count(expected_count):
        table = get_dashboard_table(warehouse)
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            snapshot = table.snapshot()
            if (
                snapshot.version
                and read_panel(snapshot, "total_events").first()[0] == expected_count
            ):
                return
            time.sleep(0.2)

    def append_event_and_stop():
        wait_for_event_count(1)
        append_input_file(tmp_path, "sent_events", [row])
        wait_for_event_count(2)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=append_event_and_stop, daemon=True).start()
    args = (
        "--events",
        events_path,
        "--topic",
        tmp_path / "topic",
        "--follow",
        "--every",
        0.2,
    )
    assert "|Total Events      |2 " in run("storefront", *home, *args)


def test_named_queries_are_listed_and_can_be_saved(spark, run, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(
        discover_queries()
    )
    run("query", "top_skus", "--data", odd_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
