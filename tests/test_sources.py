"""Tests for the CSV, point log, buffer and message stream readers."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from unittest.mock import MagicMock

import pytest

from fleetgauge.operators.readings import deduplicate_writes
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.plans.dashboard import Dashboard
from fleetgauge.plans.maintenance import (
    delete_range,
    replay_buffer,
    restore_buffered_points,
)
from fleetgauge.queries import store as queries
from fleetgauge.schemas import (
    BUFFER_LINES,
    BUFFERED_POINTS,
    CSV_FILES,
    LATENCY_METRICS,
    POINT_LOG_LINES,
    QUALITY_EVENTS,
    READINGS,
    UNDATED_RECORDS,
    WINDOW_LEVELS,
)
from fleetgauge.sinks.exports import CsvExport, write_csv_per_device
from fleetgauge.sources.csv_files import CsvFiles
from fleetgauge.sources.messages import from_kafka_records, stream_kafka
from fleetgauge.sources.point_log import PointLog
from fleetgauge.sources.text_lines import read_lines
from tests import plain_readers
from tests.plain_collector import from_millis, reading_key
from tests.support import (
    START_MS,
    assert_same_rows,
    at,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
    session_settings,
)


def drop_fields(rows, *names):
    return [
        {name: value for name, value in row.items() if name not in names}
        for row in rows
    ]


def write_lines(folder, lines):
    """Write the lines across two files, ordered by line number."""
    texts = [
        line["line_text"] + "\n"
        for line in sorted(lines, key=lambda line: line["line_no"])
    ]
    folder.mkdir()
    (folder / "1.jsonl").write_text("".join(texts[:3]), encoding="utf-8")
    (folder / "2.jsonl").write_text("".join(texts[3:]), encoding="utf-8")
    return str(folder)


def create_json_lines_df(spark, *values):
    return create_dataframe(
        spark,
        POINT_LOG_LINES,
        [{"line_no": n, "line_text": json.dumps(v)} for n, v in enumerate(values)],
    )


def make_point(time_ms, device="d", measurement="sensor_raw", **fields):
    return {
        "measurement": measurement,
        "tags": {"device_id": device},
        "fields": fields,
        "time_ms": time_ms,
    }


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        yield


def test_csv_table_matches_reference_reader(spark, any_dir):
    assert_same_rows(
        queries.read_csv_files(spark, any_dir),
        plain_readers.read_csv(read_table(any_dir, CSV_FILES)),
    )


def test_csv_files_are_parsed_across_input_splits(
    spark, odd_dir, tmp_path, small_splits
):
    files = [file | {"device_id": "given"} for file in read_table(odd_dir, CSV_FILES)]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["csv_text"].encode())
    parsed_df = CsvFiles.from_folder(spark, str(tmp_path), "given").parsed()
    result_df = parsed_df.selectExpr(
        r"bigint(regexp_extract(file_id, r'(\d+)\.csv', 1)) AS file_id",
        "* EXCEPT (file_id, rssi, seq)",
    )
    assert_same_rows(result_df, plain_readers.read_csv(files))


def test_csv_round_trip_preserves_readings_and_device_ids(spark, tmp_path):
    devices = ["room-1", "ROOM-1", "007", 'a b/é=%+*,"x', "温" * 300, "湿" * 300]
    df = create_dataframe(
        spark,
        READINGS,
        [
            {"device_id": name, "event_time": at(0.000123), "temperature": 0.1 + 0.2}
            for name in devices
        ],
    )
    columns = ["event_time", "temperature", "device_id"]
    for _ in range(2):
        write_csv_per_device(df.select(columns), str(tmp_path), "event_time")
    assert_same_rows(
        CsvFiles.from_folder(spark, str(tmp_path)).read(READINGS).select(columns),
        df.select(columns),
    )


def test_point_log_table_matches_reference_reader(spark, any_dir):
    assert_same_rows(
        queries.read_point_log(spark, any_dir),
        plain_readers.read_log(read_table(any_dir, POINT_LOG_LINES)),
    )


def test_point_log_folder_matches_reference_reader(spark, small_dir, tmp_path):
    lines = read_table(small_dir, POINT_LOG_LINES)
    log = PointLog.from_folder(spark, write_lines(tmp_path / "log", lines))
    points = plain_readers.read_log(lines)
    assert_same_rows(log.points().drop("line_no"), drop_fields(points, "line_no"))

    metrics = [
        point for point in points if point["measurement"] == LATENCY_METRICS.name
    ]
    device = metrics[-1]["device_id"]
    start_time = metrics[len(metrics) // 2]["event_time"]
    expected_times = sorted(
        point["event_time"]
        for point in metrics
        if point["device_id"] == device and point["event_time"] >= start_time
    )
    assert (
        column(log.read(LATENCY_METRICS, Period(start_time), device), "event_time")
        == expected_times
    )


def test_point_log_usage_stats(spark, any_dir):
    groups = defaultdict(list)
    for line, point in plain_readers.parse_valid_points(
        read_table(any_dir, POINT_LOG_LINES)
    ):
        device = point["tags"].get("device_id")
        groups[
            point["measurement"], device if isinstance(device, str) else "unknown"
        ].append(point | line)
    expected = [
        {
            "measurement": measurement,
            "device_id": device,
            "points": len(points),
            "line_bytes": sum(len(point["line_text"].encode()) for point in points),
            "field_names": ",".join(
                sorted(
                    {
                        name
                        for point in points
                        for name, value in point["fields"].items()
                        if value is not None
                    }
                )
            ),
            "last_time": from_millis(max(point["time_ms"] for point in points)),
        }
        for (measurement, device), points in groups.items()
    ]
    assert_same_rows(queries.dashboard_point_log(spark, any_dir), expected)


def test_buffer_table_matches_reference_reader(spark, any_dir):
    assert_same_rows(
        queries.buffer_replay(spark, any_dir),
        plain_readers.read_buffer(read_table(any_dir, BUFFER_LINES)),
    )


def test_buffer_restore_upserts_readings(spark, any_dir):
    writes = sorted(read_table(any_dir, READINGS), key=lambda row: row["write_id"])
    stored = {reading_key(row): row for row in drop_fields(writes, "write_id")}
    restored = {}
    for field in plain_readers.read_buffer(read_table(any_dir, BUFFER_LINES)):
        if field["measurement"] == READINGS.name:
            row = restored.setdefault(
                reading_key(field),
                {name: field.get(name) for name in READINGS.columns[1:]},
            )
            python_type = (
                int if READINGS.types[field["field_name"]] == "bigint" else float
            )
            row[field["field_name"]] = python_type(field["number_value"])
    assert_same_rows(
        queries.buffer_restore(spark, any_dir), (stored | restored).values()
    )


def test_buffer_replay_is_idempotent(spark, odd_dir, store, tmp_path, small_splits):
    lines = read_table(odd_dir, BUFFER_LINES)
    folder = write_lines(tmp_path / "buffer", lines)
    for _ in range(2):
        restore_buffered_points(replay_buffer(read_lines(spark, folder), store), store)
    fields = (
        store.read(BUFFERED_POINTS)
        .selectExpr(*BUFFERED_POINTS.key, "inline(fields)")
        .drop("integer")
    )
    assert_same_rows(fields, plain_readers.read_buffer(lines))
    assert rows_to_dicts(
        deduplicate_writes(store.read(READINGS)).select(
            "seq", "temperature", "humidity"
        )
    ) == [{"seq": -2, "temperature": -20.0, "humidity": None}]
    assert column(store.read(QUALITY_EVENTS), "kind") == [
        "",
        "field_dropped",
        "status_é ",
    ]


def test_kafka_records_are_converted_to_messages(spark):
    rows = [(b"site/iot/g/d/status", b"online", 1, 5, at(0)), (None, None, 0, 6, at(1))]
    kafka_df = spark.createDataFrame(
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    first, second = sorted(
        rows_to_dicts(from_kafka_records(kafka_df)), key=lambda row: row["msg_id"]
    )
    assert (first["topic"], first["payload"], first["recv_ms"]) == (
        "site/iot/g/d/status",
        b"online",
        START_MS,
    )
    assert (second["topic"], second["payload"]) == ("", b"")


def test_kafka_stream_starts_from_earliest_offsets():
    session = MagicMock()
    stream_kafka(session, "broker:9092", "messages")
    assert (
        session.readStream.format("kafka").options.call_args.kwargs["startingOffsets"]
        == "earliest"
    )


def test_export_supports_full_or_per_device_overwrite_and_partition_pruning(
    spark, tmp_path
):
    def export(devices, temperature, **options):
        rows = [
            {"device_id": device, "window_start": at(0), "temperature": temperature}
            for device in devices
        ]
        write_csv_per_device(
            create_dataframe(spark, WINDOW_LEVELS, rows),
            str(tmp_path),
            "window_start",
            **options,
        )

    export(["a", "gone"], 1.0)
    export(["a", "A", "it's\n"], 2.0)
    export(["A"], 3.0, whole_fleet=False)
    csv_export = CsvExport(spark, str(tmp_path))
    assert column(csv_export.read(WINDOW_LEVELS), "temperature", "device_id") == [
        3.0,
        2.0,
        2.0,
    ]
    device_df = csv_export.read(WINDOW_LEVELS, device="it's\n")
    assert len(device_df.inputFiles()) == 1 and column(device_df, "device_id") == [
        "it's\n"
    ]
    assert csv_export.read(WINDOW_LEVELS, device="gone").isEmpty()


def test_point_log_preserves_infinite_floats_and_far_future_timestamps(spark):
    log = PointLog(
        create_json_lines_df(
            spark,
            make_point(
                START_MS * 1000, temperature=-math.inf, humidity=math.nan, seq=math.inf
            ),
        )
    )
    result_df = log.read(READINGS).selectExpr(
        "unix_millis(event_time)", "temperature", "humidity", "seq"
    )
    assert tuple(result_df.first()) == (START_MS * 1000, -math.inf, None, None)


def test_point_log_select_returns_only_populated_columns(spark):
    excluded_points = [
        make_point(0, humidity=1),
        make_point(START_MS, "e", rssi=-1),
        make_point(START_MS, measurement="quality_event", lost=1),
    ]
    lines = [
        make_point(START_MS + 1, seq=0),
        make_point(START_MS, temperature=2),
        *excluded_points,
    ]
    log = PointLog(create_json_lines_df(spark, *lines))
    selected_df = log.select(READINGS.name, Period(at(0)), "d")
    assert selected_df.columns == [
        "measurement",
        "event_time",
        "device_id",
        "seq",
        "temperature",
    ]
    assert [row.seq for row in selected_df.collect()] == [None, 0]
    assert sum(column(Dashboard(log).storage(), "disk_bytes")) == sum(
        len(json.dumps(line)) + 1 for line in lines
    )


def test_point_log_selection_unpivots_recent_points_per_measurement_and_device(
    spark, any_dir
):
    points = plain_readers.read_log(read_table(any_dir, POINT_LOG_LINES))
    groups = defaultdict(list)
    start_time = max(row["event_time"] for row in points) - timedelta(minutes=30)
    id_columns = ("line_no", "measurement", "device_id", "event_time")
    value_types = {"text_value": str, "integer_value": int, "number_value": float}
    for row in points:
        if row["event_time"] >= start_time:
            groups[row["measurement"], row["device_id"]].append(row)
    expected = [
        {name: row[name] for name in id_columns}
        | {"column_name": name}
        | {
            value_column: value if isinstance(value, value_type) else None
            for value_column, value_type in value_types.items()
        }
        for rows in groups.values()
        for row in rows
        for name, value in row.items()
        if name not in id_columns and any(other[name] is not None for other in rows)
    ]
    assert_same_rows(queries.point_log_selection(spark, any_dir), expected)


def test_restore_skips_deleted_points_upserts_events_and_preserves_integer_precision(
    spark, store
):
    def restore(*lines):
        restore_buffered_points(
            replay_buffer(create_json_lines_df(spark, *lines), store), store
        )

    restore(f"sensor_raw,device_id=old seq=1i {START_MS}")
    delete_range(store, ALL_TIME)
    assert store.read(BUFFERED_POINTS).isEmpty()
    event = {
        "msg_id": 7,
        "device_id": "d",
        "kind": "gap",
        "event_time": at(0),
        "lost": 1,
    }
    store.table(QUALITY_EVENTS).append(create_dataframe(spark, QUALITY_EVENTS, [event]))
    invalid_timestamp_line = f"sensor_raw,device_id=d seq=3i {START_MS * 10**6}"
    restore(
        f"quality_event,device_id=d,kind=gap lost=2i {START_MS}",
        f"sensor_raw,device_id=d seq={2**53 + 1}i {START_MS}",
        f"sensor_raw,device_id=d seq=2i {START_MS * 1000}",
        invalid_timestamp_line,
    )
    assert rows_to_dicts(store.read(QUALITY_EVENTS).select("msg_id", "lost")) == [
        {"msg_id": 7, "lost": 2}
    ]
    assert column(store.read(READINGS).select("seq"), "seq") == [2, 2**53 + 1]
    assert column(store.read(READINGS, Period(at(1))).select("seq"), "seq") == [2]
    assert column(store.read(UNDATED_RECORDS), "undated_record") == [
        invalid_timestamp_line
    ]
