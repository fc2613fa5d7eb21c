"""Preparation job: transforms readings into the processed table, CSV exports and per-device reports."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    Preparation,
    PreparationSettings,
    prepare_readings,
)
from fleetgauge.periods import ALL_TIME, Period, floor_time, rule_seconds
from fleetgauge.plans.collector import CollectorOutput, backfill
from fleetgauge.runtime import checkpoint, run_concurrently
from fleetgauge.schemas import PREPARED_WINDOWS, READINGS
from fleetgauge.sensors import SENSORS
from fleetgauge.sinks.exports import write_csv_per_device, write_json_per_device
from fleetgauge.sinks.store import Store
from fleetgauge.sources.tables import Source

RAW_EXPORT = "raw"
PROCESSED_EXPORT = "processed"
REPORTS = "reports"
DEFAULT_LOOKBACK = timedelta(hours=1)


def preprocess(
    source: Source,
    exports: str | None = None,
    store: Store | None = None,
    *,
    period: Period = ALL_TIME,
    device: str | None = None,
    settings: PreparationSettings = JOB_SETTINGS,
) -> Preparation:
    """Prepare the readings from ``source``.

    If ``store`` is given, windows are upserted into its processed table by device, rule, method and window. If
    ``exports`` is given, each device's raw readings and windows (CSV) and report (JSON) are written to that folder.
    A fleet-wide run overwrites all exports; a run for one ``device`` overwrites only that device's files.
    """
    readings = source.read(READINGS, period, device)
    export_csv = partial(write_csv_per_device, whole_fleet=device is None)

    def prepare_and_write() -> Preparation:
        lazy_result = prepare_readings(readings, settings)
        prepared = replace(lazy_result, trace=checkpoint(lazy_result.trace))
        writes = (
            [partial(store.table(PREPARED_WINDOWS).upsert, prepared.windows())]
            if store
            else []
        )
        if exports:
            writes += [
                partial(
                    export_csv,
                    prepared.windows(),
                    f"{exports}/{PROCESSED_EXPORT}",
                    "window_start",
                ),
                partial(write_reports, prepared, exports, whole_fleet=device is None),
            ]
        run_concurrently(source.spark, *writes)
        return prepared

    if not exports:
        return prepare_and_write()
    raw_df = readings.selectExpr(
        "event_time", *SENSORS, "rssi", "seq", "device_id", "write_id"
    )
    export_raw = partial(export_csv, raw_df, f"{exports}/{RAW_EXPORT}", "event_time")
    return run_concurrently(source.spark, prepare_and_write, export_raw)[0]


def write_reports(
    prepared: Preparation, exports: str, whole_fleet: bool = True
) -> None:
    """Write each device's report as JSON, with nested per-sensor statistics and rounded outlier bounds."""
    write_json_per_device(
        prepared.report(bound_decimals=3), f"{exports}/{REPORTS}", whole_fleet
    )


def refresh_recent(
    source: Source,
    store: Store,
    as_of: datetime,
    *,
    lookback: timedelta = DEFAULT_LOOKBACK,
    exports: str | None = None,
    settings: PreparationSettings = JOB_SETTINGS,
) -> Preparation:
    """Reprocess the lookback period ending at ``as_of`` in isolation and upsert it into the processed table.

    The start is rounded down to a window boundary so that no stored window is overwritten by a partial one.
    """
    period = Period.through(
        floor_time(as_of - lookback, rule_seconds(settings.rule)), as_of
    )
    return preprocess(source, exports, store, period=period, settings=settings)


def collect_and_prepare(
    messages: DataFrame,
    store: Store,
    exports: str,
    settings: PreparationSettings = JOB_SETTINGS,
) -> Preparation:
    """Ingest captured messages into the store, then prepare all of the store's readings."""
    backfill(messages, CollectorOutput(store.spark, store.root))
    return preprocess(store, exports, store, settings=settings)
