"""Queries that load, compact, expire, export and read stored data."""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions import exprs
from fleetgauge.functions.temporal import utc_date
from fleetgauge.operators.capacity import compute_log_usage, count_rows_per_day
from fleetgauge.operators.readings import get_max_timestamp
from fleetgauge.operators.series import unpivot_non_empty_columns
from fleetgauge.periods import Period, parse_lookback
from fleetgauge.plans import maintenance
from fleetgauge.queries.recording import Recording, new_export_path, new_store
from fleetgauge.runtime import broadcast_if_small, checkpoint, run_concurrently
from fleetgauge.schemas import (
    BUFFER_LINES,
    BUFFERED_POINTS,
    CSV_FILES,
    POINT_FIELDS,
    POINT_LOG_LINES,
    POINT_TAGS,
    RAW_TABLES,
    READINGS,
    STORE_TABLES,
    WINDOW_LEVELS,
    TableSpec,
)
from fleetgauge.sinks.exports import CsvExport, write_csv_per_device
from fleetgauge.sinks.store import Store
from fleetgauge.sources.csv_files import CsvFiles
from fleetgauge.sources.point_log import PointLog

_RANGE_TO_DELETE = Period(
    datetime(2025, 3, 4, 10, 20, tzinfo=UTC), datetime(2025, 3, 11, 10, 10, tzinfo=UTC)
)


def store_upsert_readings(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Upsert the write log into the keyed readings table in several batches and return the table."""
    store = new_store(spark)
    maintenance.load_readings(Recording(spark, data_dir).read(READINGS), store, loads)
    return store.read(READINGS)


def buffer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay points buffered during a store outage and return one row per point and field."""
    store = new_store(spark)
    maintenance.replay_buffer(Recording(spark, data_dir).read(BUFFER_LINES), store)
    return (
        store.read(BUFFERED_POINTS)
        .selectExpr(*BUFFERED_POINTS.key, "inline(fields)")
        .drop("integer")
    )


def buffer_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore readings buffered during an outage and return the updated readings table."""
    recording = Recording(spark, data_dir)
    store = new_store(spark)
    maintenance.load_readings(recording.read(READINGS), store)
    maintenance.restore_buffered_points(
        maintenance.replay_buffer(recording.read(BUFFER_LINES), store), store
    )
    return store.read(READINGS).drop("write_id")


def store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the tables and count retained and expired rows per table and day."""
    recording = Recording(spark, data_dir)
    store = new_store(spark)
    maintenance.import_tables(recording, store)
    expired_counts = maintenance.apply_retention(
        store, get_max_timestamp(recording.read(READINGS))
    )
    retained_counts = reduce(
        DataFrame.union,
        (count_rows_per_day(store.read(spec), spec) for spec in STORE_TABLES),
    )
    return retained_counts.join(
        expired_counts, ["table_name", "day_start"], "full"
    ).selectExpr(
        "table_name",
        "day_start",
        "coalesce(n, 0) AS rows_kept",
        "coalesce(rows_removed, 0) AS rows_expired",
    )


def store_range_delete(
    spark: SparkSession, data_dir: str, period: Period = _RANGE_TO_DELETE
) -> DataFrame:
    """Delete a time range from a copy of the tables and summarize deleted and remaining rows per table."""
    store = new_store(spark)
    maintenance.import_tables(Recording(spark, data_dir), store)
    deleted_counts = (
        maintenance.delete_range(store, period)
        .groupBy("table_name")
        .agg(*exprs("sum(rows_removed) AS gone"))
    )
    remaining_stats = (
        store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS rows_left",
            "count(DISTINCT device_id) AS devices_left",
            f"min({spec.time}) AS first_time",
            f"max({spec.time}) AS last_time",
        )
        for spec in STORE_TABLES
    )
    table_stats = reduce(DataFrame.union, remaining_stats).join(
        deleted_counts, "table_name", "left"
    )
    return table_stats.selectExpr(
        "table_name", "coalesce(gone, 0) AS rows_deleted", "* EXCEPT (table_name, gone)"
    )


def store_compaction(spark: SparkSession, data_dir: str, loads: int = 10) -> DataFrame:
    """Copy the tables in batches, compact them and return all rows with per-day file counts before and after."""
    recording = Recording(spark, data_dir)
    store = new_store(spark)
    specs = (*RAW_TABLES, WINDOW_LEVELS)

    def load_in_batches(spec: TableSpec) -> DataFrame:
        sorted_rows = (
            recording.read(spec)
            .repartitionByRange(spec.time)
            .sortWithinPartitions(spec.time)
        )
        batched_rows = checkpoint(
            sorted_rows.selectExpr(
                "*", f"monotonically_increasing_id() % {loads:d} AS load"
            )
        )
        for batch_id in range(loads):
            store.table(spec).append(
                batched_rows.filter(f"load = {batch_id}"), f"copy.{batch_id:09d}"
            )
        return checkpoint(_files_per_day(store, spec, "files_before"))

    def read_with_file_counts(spec: TableSpec, counts_before: DataFrame) -> DataFrame:
        file_counts = counts_before.join(
            _files_per_day(store, spec, "files_after"), "day"
        )
        rows = store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "*", f"{utc_date(spec.time)} AS day"
        )
        return rows.join(broadcast_if_small(file_counts, counts_before.count()), "day")

    counts_before = run_concurrently(
        spark, *(partial(load_in_batches, spec) for spec in specs)
    )
    maintenance.compact(store)
    id_columns = (
        "table_name",
        "write_id",
        *POINT_TAGS,
        "event_time",
        *WINDOW_LEVELS.key[1:],
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_with_file_counts, specs, counts_before),
    ).select(
        *id_columns,
        *POINT_FIELDS,
        "n_samples",
        "n_outliers",
        "files_before",
        "files_after",
    )


def processed_csv_export(
    spark: SparkSession, data_dir: str, lookback: str = "24h"
) -> DataFrame:
    """Export all processed windows to CSV and read back those in the lookback period."""
    recording = Recording(spark, data_dir)
    export_path = new_export_path(spark)
    write_csv_per_device(recording.read(WINDOW_LEVELS), export_path, WINDOW_LEVELS.time)
    return CsvExport(spark, export_path).read(
        WINDOW_LEVELS, recording.last(lookback, WINDOW_LEVELS)
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sensor readings from exported CSV files with varying schemas."""
    return (
        CsvFiles.from_table(Recording(spark, data_dir).read(CSV_FILES))
        .parsed()
        .drop("rssi", "seq")
    )


def read_point_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point log into a flat, typed table, skipping malformed lines."""
    return PointLog(Recording(spark, data_dir).read(POINT_LOG_LINES)).points()


def dashboard_point_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the point log's point count, size in bytes and fields in use per measurement and device."""
    return compute_log_usage(
        PointLog(Recording(spark, data_dir).read(POINT_LOG_LINES)).outlines()
    )


def point_log_selection(
    spark: SparkSession, data_dir: str, lookback: str = "30m"
) -> DataFrame:
    """Unpivot recent point log rows, omitting columns that are empty for a given measurement and device."""
    points = checkpoint(
        PointLog(Recording(spark, data_dir).read(POINT_LOG_LINES)).points()
    )
    as_of = points.selectExpr("coalesce(unix_micros(max(event_time)), 0)").first()[0]
    recent_points = points.filter(
        f"unix_micros(event_time) >= {as_of - parse_lookback(lookback) // timedelta.resolution}"
    )
    unpivoted = unpivot_non_empty_columns(
        recent_points, ["measurement", "device_id"], keep=["event_time", "line_no"]
    )
    return unpivoted.selectExpr(
        "line_no", "column_name", "* EXCEPT (line_no, column_name)"
    )


def _files_per_day(store: Store, spec: TableSpec, name: str) -> DataFrame:
    files = store.read(spec).selectExpr(
        f"{utc_date(spec.time)} AS day", "_metadata.file_path"
    )
    return files.groupBy("day").agg(*exprs(f"count(DISTINCT file_path) AS {name}"))
