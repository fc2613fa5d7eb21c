"""End-to-end CLI tests, from ingesting captured messages to deleting stored data."""

import shutil
from pathlib import Path

import pytest

from fleetgauge.cli import main
from fleetgauge.plans.dashboard import PANELS
from fleetgauge.schemas import MESSAGES, PREPARED_WINDOWS, READINGS
from fleetgauge.sinks.store import Store
from fleetgauge.streaming.window_means import WINDOW_MEANS
from tests import plain_collector
from tests.support import assert_same_rows, column, read_table, write_table

NOW = "2025-03-11T11:20:00Z"


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def capture(small_dir):
    return Path(small_dir, "broker_messages.parquet")


@pytest.fixture(scope="module")
def filled(spark, run, capture, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("system")
    run("run-all", capture, base_dir / "store", base_dir / "exports")
    return Store(spark, str(base_dir / "store"))


def create_inbox_with_file(file, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Path(shutil.copy(file, tmp_path / "inbox")).parent


@pytest.mark.parametrize("panel", PANELS)
def test_dashboard_panel_reads_from_store(spark, run, filled, panel, tmp_path):
    run(
        "dashboard",
        filled.root,
        panel,
        "--start",
        "30d",
        "--as-of",
        NOW,
        "--csv",
        tmp_path / "panel",
    )
    assert not spark.read.csv(str(tmp_path / "panel"), header=True).isEmpty()


def test_dry_run_reports_match_store_reports(run, filled, capture, tmp_path, capsys):
    run("collect", capture, tmp_path, "--dry-run")
    reports = []
    for source_args in (
        [filled.root],
        [tmp_path / "point_log", "--format", "point-log"],
    ):
        capsys.readouterr()
        run("quality-report", *source_args, "--device", "rig-01")
        reports.append(sorted(capsys.readouterr().out.splitlines()))
    assert reports[0] == reports[1]
    assert any("gap" in line for line in reports[0])
    run("points", tmp_path / "point_log", "rejected_event")
    header = capsys.readouterr().out.splitlines()[1].replace("|", " ").split()
    assert header == ["measurement", "event_time", "device_id", "kind", "event_count"]


def test_exported_readings_can_be_preprocessed_offline(spark, run, filled, store):
    run(
        "preprocess",
        Path(filled.root).with_name("exports") / "raw",
        "--format",
        "csv",
        "--store",
        store.root,
    )
    assert_same_rows(store.read(PREPARED_WINDOWS), filled.read(PREPARED_WINDOWS))


def test_panel_from_exported_windows_matches_store(spark, run, filled, tmp_path):
    export_dir = Path(filled.root).with_name("exports") / "processed"
    run(
        "dashboard",
        export_dir,
        "latest_windows",
        "--format",
        "processed-csv",
        "--csv",
        tmp_path / "a",
    )
    run("dashboard", filled.root, "latest_windows", "--csv", tmp_path / "b")
    assert_same_rows(
        *(spark.read.csv(str(tmp_path / name), header=True) for name in "ab")
    )


def test_collect_live_prints_counters_on_exit(
    run, small_dir, capture, store, progress, tmp_path, capsys
):
    run(
        "collect-live",
        create_inbox_with_file(capture, tmp_path),
        store.root,
        progress,
        "--drain",
    )
    _, names, _, values, *_ = (
        line.replace("|", " ").split() for line in capsys.readouterr().out.splitlines()
    )
    expected = plain_collector.collect(read_table(small_dir, MESSAGES)).counters()
    assert [dict(zip(names, map(int, values), strict=True))] == expected


def test_backlog_handover_and_store_compaction(run, store, progress, tmp_path):
    def write_capture(name, *messages):
        rows = [
            {
                "msg_id": msg_id,
                "recv_ms": msg_id,
                "topic": f"site/iot/{group}/d/telemetry",
            }
            | {"payload": f'{{"device_id":"d","seq":{seq},"humidity":1}}'.encode()}
            for msg_id, group, seq in messages
        ]
        (tmp_path / name).mkdir()
        return write_table(tmp_path / name, MESSAGES, rows)

    backlog = write_capture("old", (1, "lab", 1))
    inbox = write_capture("new", (2, "lab", 1), (3, "hall", 9), (4, "lab", 2))
    run(
        "collect-live",
        inbox,
        store.root,
        progress,
        "--backlog",
        backlog,
        "--group",
        "lab",
        "--drain",
    )
    run("compact", store.root, "--day", "1970-01-01")
    assert (
        column(store.read(READINGS), "write_id") == [1, 4]
        and len(store.read(READINGS).inputFiles()) == 1
    )


def test_watch_applies_window_rule_option(run, small_dir, store, progress, tmp_path):
    inbox = create_inbox_with_file(Path(small_dir, "sensor_raw.parquet"), tmp_path)
    run("watch", store.root, progress, "means", inbox, "--rule", "5min", "--drain")
    assert {
        (start.minute % 5, start.second)
        for start in column(store.read(WINDOW_MEANS), "window_start")
    } == {(0, 0)}


def test_delete_requires_explicit_scope(run, small_dir, store):
    run("import", small_dir, store.root)
    with pytest.raises(SystemExit):
        run("delete", store.root)
    assert not store.read(READINGS).isEmpty()
    run("delete", store.root, "--everything")
    assert store.read(READINGS).isEmpty()


def test_rejects_nonexistent_store_path(run, tmp_path):
    with pytest.raises(SystemExit, match="no such folder"):
        run("dashboard", tmp_path / "stroe", "realtime")


def test_queries_are_listed_and_run_by_name(run, small_dir, capsys):
    run("queries")
    assert "device_climate_clusters" in capsys.readouterr().out
    run("query", small_dir, "active_devices")
    assert "rig-01" in capsys.readouterr().out
