"""Jobs that load, compact, expire and delete the store's contents."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import folders
from fleetgauge.operators.readings import deduplicate_writes
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.runtime import checkpoint, run_concurrently
from fleetgauge.schemas import (
    BUFFERED_POINTS,
    PREPARED_WINDOWS,
    RAW_COPIES,
    RAW_TABLES,
    READINGS,
    STORE_TABLES,
    UNDATED_RECORDS,
    TableSpec,
)
from fleetgauge.sinks.store import Store
from fleetgauge.sources.buffer import as_table_rows, parse_buffered_points
from fleetgauge.sources.tables import ParquetFolder

_MAINTAINED_TABLES = (*STORE_TABLES, *RAW_COPIES)
_DELETION_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "day_start": pa.timestamp("us", "UTC"),
        "rows_removed": pa.int64(),
    }
)


@dataclass(frozen=True)
class Retention:
    """Retention in days for raw rows, in any table, and for processed windows."""

    raw_days: int = 7
    processed_days: int = 30

    def days(self, spec: TableSpec) -> int:
        return (
            self.processed_days if spec.name == PREPARED_WINDOWS.name else self.raw_days
        )


DEFAULT_RETENTION = Retention()


def import_tables(source: ParquetFolder, store: Store) -> None:
    """Append a folder's five tables to the store unchanged. Re-importing the same folder creates no duplicates."""
    load_id = f"import-{hashlib.sha256(folders.qualify_path(store.spark, source.path).encode()).hexdigest()[:16]}"
    run_concurrently(
        store.spark,
        *(
            partial(store.table(spec).append, source.read(spec), load_id)
            for spec in STORE_TABLES
        ),
    )


def load_readings(log_df: DataFrame, store: Store, num_batches: int = 1) -> None:
    """Upsert a write log of readings into the store, keeping the latest write for each point.

    The log is loaded in ``num_batches`` equal-width ``write_id`` ranges, so an interruption loses at most one batch.
    Each range filter is pushed down to the scan, so a log sorted by ``write_id`` is read only once.
    """
    min_id, max_id = (
        log_df.selectExpr("min(write_id)", "max(write_id)").first()
        if num_batches > 1
        else (None, None)
    )
    boundaries = {
        min_id + (max_id - min_id) * i // num_batches
        for i in range(1, num_batches)
        if min_id is not None
    }
    for lower, upper in pairwise([None, *sorted(boundaries), None]):
        predicates = [
            f"write_id {op} {bound}"
            for op, bound in ((">", lower), ("<=", upper))
            if bound is not None
        ]
        store.table(READINGS).upsert(
            deduplicate_writes(log_df.filter(" AND ".join(predicates) or "true"))
        )


def replay_buffer(lines: DataFrame, store: Store) -> DataFrame:
    """Upsert the points from a gateway buffer, with all their fields, into the buffered points table.

    Returns this buffer's points. Records with an invalid timestamp go to the undated records table instead.
    """
    parsed_df = checkpoint(parse_buffered_points(lines))
    points = parsed_df.filter("event_time IS NOT NULL")
    run_concurrently(
        store.spark,
        partial(store.table(BUFFERED_POINTS).upsert, points),
        partial(
            store.table(UNDATED_RECORDS).upsert, parsed_df.filter("event_time IS NULL")
        ),
    )
    return points


def restore_buffered_points(points: DataFrame, store: Store) -> None:
    """Upsert one buffer's points into their target raw tables.

    Buffered events carry no message ID, so they are matched to stored events on device, kind and time.
    """
    time_bounds = points.selectExpr(
        "unix_micros(min(event_time))", "unix_micros(max(event_time))"
    ).first()
    period = Period.around_micros(*time_bounds)

    def restore_table(spec: TableSpec) -> None:
        df = as_table_rows(points, spec)
        if "msg_id" in spec.key:
            join_keys = [name for name in spec.key if name != "msg_id"]
            existing_df = store.read(spec, period).join(
                df.select(join_keys), join_keys, "left_semi"
            )
            df = df.drop("msg_id").join(
                existing_df.groupBy(join_keys).agg(F.max("msg_id").alias("msg_id")),
                join_keys,
                "left",
            )
            df = checkpoint(df)
        store.table(spec).upsert(df)

    run_concurrently(
        store.spark, *(partial(restore_table, spec) for spec in RAW_TABLES)
    )


def compact(store: Store, day: date | None = None) -> int:
    """Compact small files in all tables, for one UTC day or all days. Returns the number of partitions rewritten."""
    period = (
        Period(_midnight(day), _midnight(day) + timedelta(days=1)) if day else ALL_TIME
    )
    return sum(
        run_concurrently(
            store.spark,
            *(
                partial(store.table(spec).compact, period)
                for spec in _MAINTAINED_TABLES
            ),
        )
    )


def apply_retention(
    store: Store, as_of: datetime, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Delete rows past their retention period. Returns ``rows_removed`` per affected table and UTC day."""
    return _delete(
        store, lambda spec: Period(stop=as_of - timedelta(retention.days(spec)))
    )


def delete_range(store: Store, period: Period) -> DataFrame:
    """Delete ``period`` from all tables, which stay readable. Returns ``rows_removed`` per table and UTC day."""
    return _delete(store, lambda _: period)


def _delete(store: Store, get_period: Callable[[TableSpec], Period]) -> DataFrame:
    deleted_counts = run_concurrently(
        store.spark,
        *(
            partial(store.table(spec).delete, get_period(spec))
            for spec in _MAINTAINED_TABLES
        ),
    )
    rows = [
        dict(
            zip(
                _DELETION_REPORT_SCHEMA.names,
                (spec.name, _midnight(day), count),
                strict=True,
            )
        )
        for spec, counts_by_day in zip(_MAINTAINED_TABLES, deleted_counts, strict=True)
        for day, count in sorted(counts_by_day.items())
    ]
    return store.spark.createDataFrame(
        pa.Table.from_pylist(rows, _DELETION_REPORT_SCHEMA)
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
