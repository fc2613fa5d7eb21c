"""Tests for store writes: idempotency, full-row replacement and failure recovery."""

import math
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.plans import maintenance
from fleetgauge.plans.dashboard import Dashboard
from fleetgauge.queries.monitoring import dashboard_storage
from fleetgauge.queries.store import store_compaction
from fleetgauge.schemas import ARRIVED_READINGS, READINGS, STORE_TABLES, get_field_types
from fleetgauge.sinks import partition_writes
from fleetgauge.sinks.layout import PARTITIONS_PER_DAY_SETTING
from fleetgauge.sinks.partition_writes import IncompleteTableError
from fleetgauge.sources.tables import ParquetFolder
from tests.support import (
    assert_same_rows,
    at,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
    session_settings,
    write_table,
)

DAY = 86400


@pytest.fixture
def table(store):
    return store.table(READINGS)


@pytest.fixture
def readings(spark):
    def make_readings(*seconds, **values):
        tags = {"device_id": "d", "group_name": "g", "ts_source": "device"}
        return create_dataframe(
            spark,
            READINGS,
            [tags | {"event_time": at(second)} | values for second in seconds],
        )

    return make_readings


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def corrupt_files(files):
    """Corrupt the files so that reading any of them fails the test, and return their original contents."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"not Parquet")
    return original_contents


def test_unwritten_table_is_empty(table, readings):
    table.delete(ALL_TIME)
    assert table.read().isEmpty()
    for _ in range(2):
        table.upsert(readings())
    assert table.read().isEmpty()
    assert table.read().dtypes == list(READINGS.types.items())


def test_upsert_replaces_entire_rows(table, readings):
    table.upsert(readings(0, 5, DAY, temperature=20.0, humidity=math.nan))
    for _ in range(2):
        table.upsert(readings(5, 10, humidity=40.0))
    unchanged_df = readings(0, DAY, temperature=20.0, humidity=math.nan)
    assert_same_rows(table.read(), unchanged_df.union(readings(5, 10, humidity=40.0)))


def test_upserting_new_keys_does_not_rewrite_files(table, readings):
    table.upsert(readings(0, 20))
    original_files = list_data_files(table)
    table.upsert(readings(10, DAY))
    table.upsert(readings(15, DAY, 2 * DAY, seq=2))
    assert original_files < list_data_files(table)
    assert column(table.read(), "seq", "event_time") == [None, None, 2, None, 2, 2]


def test_upsert_accepts_updates_derived_from_target_table(table, readings):
    table.upsert(readings(0, 5, DAY, seq=1))
    updates_df = table.read().withColumns(
        {
            "event_time": F.expr("event_time + INTERVAL 5 SECONDS"),
            "seq": F.col("seq") + 1,
        }
    )
    table.upsert(updates_df)
    assert column(table.read(), "seq", "event_time") == [1, 2, 2, 1, 2]


def test_upsert_reads_and_rewrites_only_affected_partitions(
    spark, store, table, readings
):
    seconds = range(0, DAY, 120)
    with session_settings(spark, {PARTITIONS_PER_DAY_SETTING: 48}):
        table.append(readings(*seconds, seq=1))
    updated_seconds = [0, seconds[-1]]
    times_by_file = {
        file: set(pq.read_table(file)["event_time"].to_pylist())
        for file in list_data_files(table)
    }
    affected_files = {
        file
        for file, times in times_by_file.items()
        if times & set(map(at, updated_seconds))
    }
    unaffected_contents = corrupt_files(list_data_files(table) - affected_files)
    assert (len(affected_files), len(unaffected_contents)) == (2, 46)

    store.table(READINGS).upsert(readings(*updated_seconds, seq=2))
    assert unaffected_contents.keys() < list_data_files(
        table
    ) and not affected_files & list_data_files(table)
    for file, content in unaffected_contents.items():
        file.write_bytes(content)
    assert column(table.read(), "seq", "event_time") == [
        2,
        *[1] * (len(seconds) - 2),
        2,
    ]


def test_append_writes_timestamp_statistics_without_changing_session_config(
    spark, table, readings
):
    table.append(readings(0, 5))
    (file,) = list_data_files(table)
    assert pq.read_metadata(file).row_group(0).column(
        READINGS.columns.index("event_time")
    ).statistics.max == at(5)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_read_spans_prunes_by_device_bucket_and_hour(spark, store, readings):
    table = store.table(ARRIVED_READINGS)
    rows = [
        {"device_id": f"d{n}", "event_time": at(3600 * hour)}
        for n in range(12)
        for hour in range(3)
    ]
    with session_settings(spark, {PARTITIONS_PER_DAY_SETTING: 96}):
        table.append(create_dataframe(spark, READINGS, rows))
    spans = readings(3600, device_id="d3").selectExpr(
        "device_id", "event_time AS first", "timestamp(NULL) AS last"
    )
    result_df = table.read_spans(spans)
    assert len(result_df.inputFiles()) == 2 < len(list_data_files(table)) / 3
    assert column(result_df.filter("device_id = 'd3'"), "event_time") == [
        at(3600),
        at(7200),
    ]


def test_upsert_can_remove_keys_and_empty_a_partition(table, readings):
    table.upsert(readings(0, 5, DAY))
    table.upsert(readings(5, seq=1), remove=readings(0, 5, DAY, 2 * DAY))
    assert_same_rows(table.read(), readings(5, seq=1))
    table.upsert(readings(DAY))
    assert column(table.read(), "event_time") == [at(5), at(DAY)]


@pytest.mark.parametrize("write", ["upsert", "append"])
def test_failed_write_leaves_table_unchanged(table, readings, write):
    table.upsert(readings(0, DAY, seq=1))
    failing_df = (
        readings(0, seq=2)
        .union(readings(DAY, seq=3))
        .filter("assert_true(seq = 2, 'cut short') IS NULL")
    )
    with pytest.raises(PySparkException, match="cut short"):
        getattr(table, write)(failing_df)
    assert column(table.read(), "seq") == [1, 1]


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_interrupted_partition_swap_fails_reads_until_next_write(
    table, readings, monkeypatch, job
):
    table.upsert(readings(0, DAY, seq=1))
    table.upsert(readings(5, seq=2))
    original_write = partition_writes._write

    def crash_during_swap(*args):
        """Simulate a crash after Spark removes the old partition but before it moves the staged one into place."""
        original_write(*args)
        (partition,) = Path(table.path).glob("*=2025-03-09/*")
        shutil.move(
            partition,
            Path(table.path, ".spark-staging-0", partition.parent.name, partition.name),
        )
        raise OSError("simulated crash")

    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="simulated crash"
    ):
        patcher.setattr(partition_writes, "_write", crash_during_swap)
        table.upsert(readings(5, seq=2)) if job == "upsert" else table.compact()
    with pytest.raises(IncompleteTableError):
        table.read()
    table.append(readings(10, seq=3))
    assert column(table.read(), "seq", "event_time") == [1, 2, 3, 1]


def test_compaction_is_idempotent_and_table_remains_writable(store, table, readings):
    for load_id in range(4):
        table.append(
            readings(load_id, load_id, DAY + load_id, humidity=math.nan),
            f"writer.{load_id}",
        )
    original_rows = rows_to_dicts(table.read())
    assert (
        maintenance.compact(store, date(2025, 3, 9)) == 1
        and len(list_data_files(table)) == 5
    )
    assert maintenance.compact(store) == 1 and len(files := list_data_files(table)) == 2
    assert maintenance.compact(store) == 0 and list_data_files(table) == files
    table.append(readings(3, 3, DAY + 3, humidity=math.nan), "writer.3")
    assert_same_rows(table.read(), original_rows)
    table.upsert(readings(0, seq=9))
    table.delete(Period(at(1)))
    assert_same_rows(table.read(), readings(0, seq=9))


def test_compaction_query_preserves_rows(spark, odd_dir):
    actual = store_compaction(spark, odd_dir).toArrow()
    data_columns = actual.column_names[:-2]
    stored_rows = [
        row | {"table_name": spec.name}
        for spec in STORE_TABLES
        for row in read_table(odd_dir, spec)
    ]
    assert_same_rows(
        actual.select(data_columns),
        [{name: row.get(name) for name in data_columns} for row in stored_rows],
    )
    daily_row_counts = Counter(
        (
            row["table_name"],
            (row["event_time"] or row["window_start"]).date(),
            row["files_before"],
            row["files_after"],
        )
        for row in rows_to_dicts(actual)
    )
    assert all(
        1 <= files_after <= min(files_before, 3)
        for *_, files_before, files_after in daily_row_counts
    )
    assert (
        min(
            files_before
            for (*_, files_before, _), count in daily_row_counts.items()
            if count >= 200
        )
        >= 10
    )


def test_imports_retain_rows_from_each_folder_without_duplicates(
    spark, store, tmp_path
):
    for device in "aba":
        (folder := tmp_path / device).mkdir(exist_ok=True)
        for spec in STORE_TABLES:
            write_table(
                folder,
                spec,
                (
                    [{"device_id": device, "event_time": at(0)}]
                    if spec == READINGS
                    else []
                ),
            )
        maintenance.import_tables(ParquetFolder(spark, str(folder)), store)
    assert column(store.read(READINGS), "device_id") == ["a", "b"]


def test_deduplication_is_needed_only_after_append(store, table, readings):
    table.upsert(readings(0, write_id=1, seq=1))
    assert store.has_unique_keys(READINGS)
    table.append(readings(0, write_id=2, seq=2))
    assert column(store.stored_readings(), "seq") == [2]


def test_append_is_idempotent_per_load_id(table, readings):
    for load_id in ("first", "second", "second"):
        table.append(readings(0, 0, DAY), load_id)
    assert table.read().count() == 6


def test_delete_includes_start_and_excludes_stop(table, readings):
    table.append(readings(-0.001, 0, DAY, 2 * DAY - 0.001, 2 * DAY))
    table.append(readings(5))
    table.delete(Period(at(0), at(2 * DAY)))
    assert column(table.read(), "event_time") == [at(-0.001), at(2 * DAY)]
    files = list_data_files(table)
    table.delete(Period(at(0), at(2 * DAY)))
    assert list_data_files(table) == files


def test_delete_skips_emptied_partitions_until_late_data_arrives(table, readings):
    table.append(readings(0, 5, DAY, 3 * DAY))
    expired_period = Period(stop=at(2 * DAY))
    assert table.delete(expired_period) == {date(2025, 3, 9): 2, date(2025, 3, 10): 1}
    original_contents = corrupt_files(list_data_files(table))
    assert not table.delete(expired_period)
    for file, content in original_contents.items():
        file.write_bytes(content)
    table.append(readings(7))
    assert table.delete(expired_period) == {date(2025, 3, 9): 1}
    assert column(table.read(), "event_time") == [at(3 * DAY)]


def test_retention_is_idempotent_and_full_delete_leaves_tables_readable(
    spark, store, odd_dir
):
    maintenance.import_tables(ParquetFolder(spark, odd_dir), store)
    retention = maintenance.Retention(raw_days=1, processed_days=2)
    assert (
        sum(
            column(
                maintenance.apply_retention(store, at(DAY + 600), retention),
                "rows_removed",
            )
        )
        > 0
    )
    assert (
        sum(
            column(
                maintenance.apply_retention(store, at(DAY + 600), retention),
                "rows_removed",
            )
        )
        == 0
    )
    assert_same_rows(
        store.read(READINGS),
        [row for row in read_table(odd_dir, READINGS) if row["event_time"] >= at(600)],
    )

    remaining_count = sum(column(Dashboard(store).storage(), "points"))
    assert (
        sum(column(maintenance.delete_range(store, ALL_TIME), "rows_removed"))
        == remaining_count
    )
    assert column(Dashboard(store).storage(), "points") == [0] * 5


def test_storage_stats(spark, any_dir):
    stats_by_table = {
        row["table_name"]: row
        for row in rows_to_dicts(dashboard_storage(spark, any_dir))
    }
    for spec in STORE_TABLES:
        rows, is_processed = read_table(any_dir, spec), spec.name == "sensor_processed"
        assert stats_by_table.pop(spec.name) == {
            "table_name": spec.name,
            "bucket": "processed" if is_processed else "raw",
            "retention_days": 30 if is_processed else 7,
            "points": len(rows),
            "field_values": sum(
                row.get(name) is not None
                for row in rows
                for name in get_field_types(spec)
            ),
            "disk_bytes": Path(any_dir, f"{spec.name}.parquet").stat().st_size,
        }
    assert not stats_by_table


def test_storage_stats_report_zero_bytes_for_unwritten_tables(store, table, readings):
    table.append(readings(0, DAY, seq=1))
    sizes = column(Dashboard(store).storage(), "disk_bytes")
    assert sizes == [
        0,
        0,
        0,
        0,
        sum(file.stat().st_size for file in list_data_files(table)),
    ]


def test_upsert_skips_older_row_groups_using_parquet_statistics(table, readings):
    table.upsert(readings(0, 1, seq=1))
    (older_file,) = list_data_files(table)
    original_bytes = older_file.read_bytes()
    footer_size = 8 + int.from_bytes(original_bytes[-8:-4], "little")
    # Corrupt the data pages but keep the footer, so that reading more than the statistics fails the test.
    older_file.write_bytes(
        original_bytes[:4].ljust(len(original_bytes) - footer_size, b"\xff")
        + original_bytes[-footer_size:]
    )
    table.upsert(readings(2, 4, seq=2))
    table.upsert(readings(3, 5, seq=3))
    older_file.write_bytes(original_bytes)
    table.upsert(readings(5, 6, seq=4))
    assert column(table.read(), "seq", "event_time") == [1, 1, 2, 3, 2, 4, 4]


@pytest.mark.parametrize(
    "seconds", ["bigint(NULL)", "NULL, 0", "-90000000000, 900000000000"]
)
def test_upsert_replaces_rows_with_null_or_extreme_timestamps(table, readings, seconds):
    for seq in (1, 2):
        df = readings(0, seq=seq).selectExpr(
            "*", f"explode(array({seconds})) AS second"
        )
        table.upsert(df.withColumn("event_time", F.timestamp_seconds("second")))
    assert column(table.read().select("seq"), "seq") == [2] * df.count()
