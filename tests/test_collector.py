"""Test the batch and streaming collectors against the pure-Python reference implementation."""

import json
import threading
import time
from collections import defaultdict
from contextlib import nullcontext
from functools import cache, partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.models.clock_drift import fit_clock_drift
from fleetgauge.operators import collection
from fleetgauge.operators.tracking import CollectorSettings, track_messages
from fleetgauge.operators.validation import validate_messages
from fleetgauge.plans.collector import CollectorOutput, backfill
from fleetgauge.queries import collector, messages, models
from fleetgauge.queries.recording import Recording
from fleetgauge.runtime import checkpoint
from fleetgauge.schemas import (
    ARRIVAL_ORDER,
    LATENCY_METRICS,
    MESSAGES,
    POINT_FIELDS,
    RAW_TABLES,
    READINGS,
)
from fleetgauge.sources.replay import Replay, run_replay
from fleetgauge.streaming.collector import RunningTotals, hand_over, start_collector
from fleetgauge.streaming.tracking import start_tracking
from tests import plain_collector
from tests.plain_collector import Collected, saturating_sum, number, reading_key
from tests.plain_readers import parse_record
from tests.support import (
    assert_same_rows,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
    force_large_group_paths,
)


@cache
def expected_for(folder: str) -> Collected:
    return plain_collector.collect(read_table(folder, MESSAGES))


def assert_complete_output(output: CollectorOutput, expected: Collected) -> None:
    tables = expected.tables() | {READINGS.name: expected.readings_table()}
    for spec in RAW_TABLES:
        rows = [
            {
                name: (row | {"write_id": row["msg_id"]}).get(name)
                for name in spec.columns
            }
            for row in tables[spec.name]
        ]
        assert_same_rows(output.store.read(spec), rows)
    assert_same_rows(output.dead_letters(), expected.dead_letters)


def telemetry(
    seq: int, extra_fields: str = "", group: str = "g", recv_ms: int = 0
) -> dict:
    payload = f'{{"device_id":"d","seq":{seq},"humidity":1{extra_fields}}}'.encode()
    return {
        "topic": f"site/iot/{group}/d/telemetry",
        "payload": payload,
        "recv_ms": recv_ms,
    }


def create_messages_df(spark, rows):
    return create_dataframe(
        spark, MESSAGES, [row | {"msg_id": msg_id} for msg_id, row in enumerate(rows)]
    )


EXPECTED_ROWS = {
    "validate_envelope": lambda expected: expected.envelopes,
    "validate_fields": lambda expected: expected.fields,
    "arbitrate_timestamps": Collected.clocks,
    "sequence_status": Collected.verdicts,
    "dead_letters": lambda expected: expected.dead_letters,
    "derive_quality_events": lambda expected: expected.events,
    "pong_round_trips": lambda expected: expected.pongs,
    "latency_decomposition": Collected.latencies,
    "boot_loss_reconciliation": Collected.boots,
    "collector_backfill": Collected.readings_table,
    "collector_stream": Collected.readings_table,
    "collector_counters": Collected.counters,
    "stream_sequence_status": Collected.verdicts,
    "stream_latency_decomposition": Collected.latencies,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_reference_implementation(results, any_dir, name):
    assert_same_rows(results[name].result(), EXPECTED_ROWS[name](expected_for(any_dir)))


@pytest.mark.parametrize(
    "query",
    [
        messages.sequence_status,
        messages.latency_decomposition,
        messages.boot_loss_reconciliation,
    ],
)
def test_splitting_skewed_devices_preserves_results(spark, any_dir, query):
    with force_large_group_paths(
        spark, group_rows=len(expected_for(any_dir).envelopes) // 40
    ):
        assert_same_rows(
            query(spark, any_dir), EXPECTED_ROWS[query.__name__](expected_for(any_dir))
        )


def test_skewed_device_is_detected_and_split_in_every_micro_batch(spark, progress):
    """One device sends a third of all messages over ten seconds, with duplicate sequence numbers and reboots."""
    seqs = [step % 500 - 7 * (step % 11 == 0) + 7 for step in range(1200)]
    skewed_rows = [
        telemetry(seq, f',"uptime_s":{step % 500 // 20}', recv_ms=step * 8)
        for step, seq in enumerate(seqs)
    ]
    other_rows = [
        {
            "topic": f"site/iot/g/o{n % 50}/status",
            "payload": b"online",
            "recv_ms": n * 4,
        }
        for n in range(2400)
    ]
    messages_df = create_messages_df(spark, skewed_rows + other_rows)
    replay = Replay(messages_df, MESSAGES, ARRIVAL_ORDER, min_batches=2)
    batches = []

    def collect_batch(tracked_df, _load):
        batches.append(
            rows_to_dicts(
                tracked_df.selectExpr("*", "spark_partition_id() AS task").filter(
                    "device_id = 'd'"
                )
            )
        )

    with force_large_group_paths(spark, group_rows=150):
        for _ in range(2):
            run_replay(
                start_tracking(replay.stream, progress, collect_batch, carry=()),
                replay,
                batches=1,
            )
    for batch in batches:
        partition_ids = [row["task"] for row in batch]
        assert max(map(partition_ids.count, partition_ids)) < len(batch) / 3
    expected = plain_collector.collect(rows_to_dicts(messages_df)).verdicts()
    assert_same_rows(
        [
            plain_collector.select_fields(row, *expected[0])
            for batch in batches
            for row in batch
        ],
        expected,
    )


def test_handover_and_restart_match_uninterrupted_run(
    spark, odd_dir, tmp_path, progress
):
    messages_df = Recording(spark, odd_dir).read(MESSAGES)
    output = CollectorOutput(spark, str(tmp_path / "out"))
    arrival_times = column(messages_df, "recv_ms")
    is_backlog = f"recv_ms < {arrival_times[len(arrival_times) // 2]}"
    replay = Replay(
        messages_df.filter(f"NOT {is_backlog}"), MESSAGES, ARRIVAL_ORDER, min_batches=2
    )
    run_replay(
        hand_over(messages_df.filter(is_backlog), replay.stream, output, progress),
        replay,
        batches=1,
    )
    unreadable_df = messages_df.filter(
        "raise_error('the capture was read again') IS NULL"
    )
    run_replay(hand_over(unreadable_df, replay.stream, output, progress), replay)
    assert_complete_output(output, expected_for(odd_dir))


def test_handover_query_returns_all_stored_rows(spark, small_dir):
    expected = expected_for(small_dir)
    actual_df = collector.collector_handover(spark, small_dir)
    rows = [
        row | {"table_name": name, "series_tag": row.get("ts_source") or row["kind"]}
        for name, table in (
            expected.tables() | {READINGS.name: expected.readings_table()}
        ).items()
        for row in table
    ]
    assert_same_rows(
        actual_df, [{name: row.get(name) for name in actual_df.columns} for row in rows]
    )


def test_group_and_sequence_capacity_are_configurable(spark):
    messages_df = create_messages_df(
        spark,
        [
            telemetry(1),
            telemetry(2),
            telemetry(9, group="other"),
            telemetry(3),
            telemetry(1),
        ],
    )
    for capacity, last_status in ((3, "duplicate"), (2, "out_of_order")):
        tracked_df = track_messages(
            messages_df, settings=CollectorSettings("g", capacity)
        )
        assert column(tracked_df, "status", "msg_id") == [
            "first",
            "ok",
            "ok",
            last_status,
        ]


def test_overlapping_backfills_do_not_duplicate_dead_letters(spark, tmp_path):
    messages_df = create_messages_df(spark, [telemetry(-1), telemetry(-2)])
    output = CollectorOutput(spark, str(tmp_path))
    for batch_df in (
        messages_df.filter("msg_id = 0"),
        messages_df,
        messages_df.filter("msg_id = 0"),
    ):
        backfill(batch_df, output)
    assert column(output.dead_letters(), "msg_id") == [0, 1]


def test_json_validity_is_independent_of_size_and_depth(spark):
    nested_json = "[" * 30_000 + '{"a":"]"}' + "]" * 30_000
    valid = [
        f',"x":{"9" * 6000}',
        f',"{"k" * 60_000}":1',
        f',"x":{nested_json}',
        f',"temperature":21.{"5" * 1200}',
    ]
    # Each payload is deliberately malformed only within its oversized key or value.
    malformed = [
        f',"x":0{"9" * 6000}',
        rf',"{"k" * 60_000}\q":1',
        f',"x":{nested_json.replace(":", ",")}',
        f',"x":{nested_json[:-1]}',
    ]
    validated_df = validate_messages(
        create_messages_df(spark, [telemetry(1, extra) for extra in valid + malformed])
    )
    assert column(validated_df, "reason", "msg_id") == [None] * 4 + ["invalid_json"] * 4
    assert column(validated_df, "temperature", "msg_id")[3] == pytest.approx(21 + 5 / 9)


def test_counter_saturation_is_logged(store, caplog):
    totals = RunningTotals(store)
    counts = dict.fromkeys(collection.COUNTERS, 0) | {"lost_packets": 2**62}
    totals.add(counts, "writer.0")
    assert "largest" not in caplog.text
    totals.add(counts, "writer.1")
    assert "lost_packets has reached the largest" in caplog.text


def test_measured_latency_includes_batch_wait_time(spark, tmp_path, progress):
    replay = Replay(
        create_messages_df(
            spark, [telemetry(1, recv_ms=int(time.time() - 3600) * 1000)]
        ),
        MESSAGES,
        ARRIVAL_ORDER,
    )
    output = CollectorOutput(spark, str(tmp_path / "out"))
    run_replay(start_collector(replay.stream, output, progress, measure=True), replay)
    (proc_ms,) = column(output.store.read(LATENCY_METRICS), "proc_ms")
    assert 3_600_000 < proc_ms < 3_900_000


def test_steep_linear_clock_drift_has_near_zero_rmse(spark):
    points_df = spark.range(60_000).selectExpr(
        "string(id % 6) AS device_id",
        "true AS accepted",
        "id AS uptime_s",
        "id * (1000 + id % 6 * 77) AS clock_offset_ms",
    )
    assert max(column(fit_clock_drift(points_df), "rmse_ms")) < 0.001


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    output = CollectorOutput(spark, str(tmp_path))
    backfill(Recording(spark, odd_dir).messages(), output)
    assert_complete_output(output, expected_for(odd_dir))
    with force_large_group_paths(spark):
        backfill(Recording(spark, odd_dir).messages(), output)
    assert_complete_output(output, expected_for(odd_dir))


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    output = CollectorOutput(spark, str(tmp_path))
    backfill(create_dataframe(spark, MESSAGES, []), output)
    assert_complete_output(output, Collected())


@pytest.mark.parametrize("split_after_restart", [False, True])
def test_batch_retry_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, progress, split_after_restart
):
    replay = Replay(
        Recording(spark, odd_dir).read(MESSAGES), MESSAGES, ARRIVAL_ORDER, min_batches=4
    )
    output = CollectorOutput(spark, str(tmp_path / "out"))
    published = []
    start_query = partial(start_collector, replay.stream, output, progress)

    def crash_in_second_batch(totals):
        published.append(totals)
        if len(published) == 2:
            raise OSError("simulated crash before the batch is committed")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_replay(start_query(publish=crash_in_second_batch), replay)
    with force_large_group_paths(spark) if split_after_restart else nullcontext():
        for _ in range(2):
            run_replay(start_query(publish=published.append), replay)

    assert_complete_output(output, expected_for(odd_dir))
    assert len(published) == 5
    assert published[1] == published[2]
    assert (
        published[-1:]
        == expected_for(odd_dir).counters()
        == rows_to_dicts(RunningTotals(output.store).read())
    )


def test_totals_after_restart_match_uninterrupted_run(spark, odd_dir):
    expected = expected_for(odd_dir)
    groups = defaultdict(list)
    for name, rows in (
        expected.tables() | {READINGS.name: expected.readings_table()}
    ).items():
        for row in rows:
            groups[name, row["device_id"]].append(row)
    totals = [
        {
            "table_name": name,
            "device_id": device,
            "n_rows": len(rows),
            "net_ms_sum": sum(latencies) if latencies else None,
        }
        | {"lost": saturating_sum(row.get("lost") for row in rows)}
        for (name, device), rows in groups.items()
        for latencies in [
            [row["net_ms"] for row in rows if row.get("net_ms") is not None]
        ]
    ]
    assert_same_rows(collector.collector_restart(spark, odd_dir), totals)


@pytest.mark.parametrize("name", ["collector_merge_into_store"])
def test_merge_upserts_whole_rows_and_preserves_unmatched_rows(results, any_dir, name):
    existing_rows = sorted(
        read_table(any_dir, READINGS), key=lambda row: row["write_id"]
    )
    merged = {reading_key(row): row | {"origin": "kept"} for row in existing_rows}
    for row in expected_for(any_dir).readings_table():
        merged[reading_key(row)] = row | {
            "origin": "replaced" if reading_key(row) in merged else "inserted"
        }
    expected = [
        plain_collector.select_fields(row, *READINGS.columns[1:], "origin")
        for row in merged.values()
    ]
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", ["collector_dry_run"])
def test_dry_run_logs_every_point(results, any_dir, name):
    rows_by_series = defaultdict(list)
    for table, rows in expected_for(any_dir).tables().items():
        for row in rows:
            rows_by_series[
                table, row["device_id"], row.get("ts_source") or row["kind"]
            ].append(row)
    expected = [
        {
            "measurement": table,
            "device_id": device,
            "series_tag": tag,
            "points": len(rows),
        }
        | {
            "field_count": sum(
                row.get(field) is not None for row in rows for field in POINT_FIELDS
            )
        }
        | {
            "first_time": min(row["event_time"] for row in rows),
            "last_time": max(row["event_time"] for row in rows),
        }
        for (table, device, tag), rows in rows_by_series.items()
    ]
    assert_same_rows(results[name].result(), expected)


def test_dry_run_line_protocol_matches_logged_point(spark, odd_dir, tmp_path):
    backfill(
        Recording(spark, odd_dir).messages(),
        CollectorOutput(spark, str(tmp_path), dry_run=True),
    )
    assert {path.name for path in tmp_path.iterdir()} == {"point_log", "dead_letters"}
    lines = [
        line
        for file in Path(tmp_path, "point_log").rglob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert lines
    for point in map(json.loads, lines):
        tags = {
            name: text + " " * text.endswith("\\")
            for name, text in point["tags"].items()
            if text
        }
        fields = {
            name: value if name == "detail" else number(value)
            for name, value in point["fields"].items()
            if value != "NaN"
        }
        assert parse_record(point["lp"]) == (
            point["measurement"],
            tags,
            fields,
            point["time_ms"],
        )


def test_measured_latency_covers_every_reading(spark, small_dir):
    rows_by_id = {
        row["msg_id"]: row
        for row in rows_to_dicts(collector.stream_measured_latency(spark, small_dir))
    }
    assert rows_by_id.keys() == {
        row["msg_id"] for row in expected_for(small_dir).stored()
    }
    assert all(
        rows_by_id[row["msg_id"]]["net_ms"] == row["net_ms"]
        for row in expected_for(small_dir).latencies()
    )
    for row in rows_by_id.values():
        assert row["proc_ms"] > 0
        assert row["write_ms"] > 0
        assert row["e2e_ms"] == (
            None
            if row["net_ms"] is None
            else row["net_ms"] + row["proc_ms"] + row["write_ms"]
        )


def test_clock_drift_matches_least_squares_fit(spark, any_dir):
    points_by_device = defaultdict(list)
    for row in expected_for(any_dir).accepted:
        if row["uptime_s"] is not None and abs(row["offset"]) <= 86_400_000:
            points_by_device[row["device_id"]].append(
                (float(row["uptime_s"]), row["offset"])
            )
    fits = {
        row["device_id"]: row
        for row in rows_to_dicts(models.clock_drift_fit(spark, any_dir))
    }
    assert fits.keys() == {
        device
        for device, points in points_by_device.items()
        if len({x for x, _ in points}) > 1
    }
    for device, fit in fits.items():
        x, y = np.array(points_by_device[device]).T
        slope, intercept = np.polyfit(x, y, 1)
        assert (fit["n"], fit["drift_ms_per_s"], fit["offset_ms"]) == pytest.approx(
            (len(x), slope, intercept), abs=1e-6, rel=1e-6
        )
        assert fit["rmse_ms"] == pytest.approx(np.std(y - slope * x), abs=0.01)


def test_saving_device_state_does_not_cause_batch_recomputation(spark, progress):
    messages_df = create_messages_df(
        spark, [telemetry(seq, recv_ms=seq) for seq in range(10)]
    )
    replay = Replay(messages_df, MESSAGES, ARRIVAL_ORDER, min_batches=2)
    rows_read = spark.sparkContext.accumulator(0)
    reread_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def consume_after_snapshot(tracked_df, _load):
        snapshot_path = Path(
            progress, "device_memories", f"load_id={len(reread_counts)}"
        )
        deadline = time.time() + 120
        while not snapshot_path.exists() and time.time() < deadline:
            time.sleep(0.1)
        time.sleep(1)
        rows_read_before = rows_read.value
        assert tracked_df.count() == 5
        reread_counts.append(rows_read.value - rows_read_before)

    run_replay(
        start_tracking(
            replay.stream.mapInArrow(count_rows, MESSAGES.ddl),
            progress,
            consume_after_snapshot,
        ),
        replay,
    )
    assert reread_counts == [0, 0]


def test_write_does_not_block_totals_when_measuring_latency(spark, tmp_path, progress):
    replay = Replay(create_messages_df(spark, [telemetry(1)]), MESSAGES, ARRIVAL_ORDER)
    published = threading.Event()

    class BlockingOutput(CollectorOutput):
        def write(self, *args):
            assert published.wait(60)
            super().write(*args)

    output = BlockingOutput(spark, str(tmp_path / "out"))
    run_replay(
        start_collector(
            replay.stream,
            output,
            progress,
            measure=True,
            publish=lambda _: published.set(),
        ),
        replay,
    )
    assert output.store.read(LATENCY_METRICS).count() == 1


def test_only_skewed_device_rows_are_checkpointed(spark, monkeypatch):
    other_rows = [
        {"topic": f"site/iot/g/o{n % 50}/status", "payload": b"online", "recv_ms": n}
        for n in range(500)
    ]
    messages_df = create_messages_df(
        spark, [telemetry(seq, recv_ms=seq) for seq in range(100)] + other_rows
    )
    row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(
        "fleetgauge.operators.tracking.checkpoint", checkpoint_and_count
    )
    with force_large_group_paths(spark):
        assert track_messages(messages_df).count() == 600
    assert max(row_counts) == 100
