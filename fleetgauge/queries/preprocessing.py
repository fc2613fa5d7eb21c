"""End-to-end preprocessing queries with different settings, sources and schedules."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.outliers import NAMED_RULES
from fleetgauge.operators.preparation import PreparationSettings, prepare_readings
from fleetgauge.operators.readings import get_max_timestamp
from fleetgauge.plans.dashboard import Dashboard
from fleetgauge.plans.preprocess import (
    collect_and_prepare,
    preprocess,
    refresh_recent,
    write_reports,
)
from fleetgauge.queries.recording import (
    Recording,
    new_export_path,
    new_checkpoint_path,
    new_store,
)
from fleetgauge.schemas import (
    CSV_FILES,
    POINT_LOG_LINES,
    PREPARED_WINDOWS,
    READINGS,
    WINDOW_LEVELS,
)
from fleetgauge.sinks.store import Store
from fleetgauge.sources.csv_files import CsvFiles
from fleetgauge.sources.point_log import PointLog
from fleetgauge.sources.replay import run_replay
from fleetgauge.streaming.batches import stop_after_next_batch
from fleetgauge.streaming.preprocess import start_incremental_preprocess
from fleetgauge.streaming.refresh import start_refresh_loop


def preprocess_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all readings with 30-second windows and rolling IQR fences, and return the processed table."""
    store = new_store(spark)
    preprocess(Recording(spark, data_dir), new_export_path(spark), store)
    return store.read(PREPARED_WINDOWS)


def processed_series(
    spark: SparkSession, data_dir: str, lookback: str = "30m"
) -> DataFrame:
    """Return recent values from the processed table with their rolling mean, delta and min-max scaled value."""
    recording = Recording(spark, data_dir)
    store = new_store(spark)
    preprocess(recording, store=store)
    return Dashboard(store, recording.last(lookback)).processed_series()


def preprocess_hampel_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess readings with one-minute windows and the Hampel filter, and return the processed table."""
    store = new_store(spark)
    settings = PreparationSettings(rule="1min", outliers=NAMED_RULES["hampel"])
    preprocess(
        Recording(spark, data_dir), new_export_path(spark), store, settings=settings
    )
    return store.read(PREPARED_WINDOWS)


def preprocess_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's removed, flagged and imputed counts and fitted parameters per device and sensor."""
    prepared = preprocess(Recording(spark, data_dir))
    write_reports(prepared, new_export_path(spark))
    return prepared.report_by_sensor()


def preprocess_global_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows with the ``prepare_readings`` defaults: full-history fences per device, and no devices skipped."""
    return prepare_readings(Recording(spark, data_dir).read(READINGS)).windows()


def preprocess_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess exported CSV files offline and return the resulting windows."""
    csv_files = CsvFiles.from_table(Recording(spark, data_dir).read(CSV_FILES))
    return preprocess(csv_files, new_export_path(spark)).windows()


def preprocess_point_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the collector's dry-run log and return the resulting windows."""
    point_log = PointLog(Recording(spark, data_dir).read(POINT_LOG_LINES))
    return preprocess(point_log, new_export_path(spark)).windows()


def messages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured messages, preprocess the resulting readings and return the processed table."""
    store = new_store(spark)
    collect_and_prepare(
        Recording(spark, data_dir).messages(), store, new_export_path(spark)
    )
    return store.read(PREPARED_WINDOWS)


def preprocess_lookback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the last hour and upsert it into a copy of the processed table; ``rewritten`` flags upserted rows."""
    recording = Recording(spark, data_dir)
    store = _store_with_existing_windows(recording)
    refreshed = refresh_recent(
        recording, store, get_max_timestamp(recording.read(READINGS))
    )
    upserted_keys = refreshed.windows().selectExpr(
        *PREPARED_WINDOWS.key, "true AS rewritten"
    )
    merged = store.read(PREPARED_WINDOWS).join(
        upserted_keys, list(PREPARED_WINDOWS.key), "left"
    )
    return merged.fillna({"rewritten": False})


def preprocess_timed_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, stop and restart the refresh loop on a copy of the processed table, and return the result."""
    recording = Recording(spark, data_dir)
    checkpoint_path = new_checkpoint_path(spark)
    store = _store_with_existing_windows(recording)
    for _ in range(2):
        query = start_refresh_loop(
            recording,
            store,
            checkpoint_path,
            clock=lambda: get_max_timestamp(recording.read(READINGS)),
        )
        stop_after_next_batch(query)
    return store.read(PREPARED_WINDOWS)


def preprocess_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess streamed readings incrementally in micro-batches and return the processed table."""
    replay = Recording(spark, data_dir).reading_replay()
    store = new_store(spark)
    run_replay(
        start_incremental_preprocess(replay.stream, store, new_checkpoint_path(spark)),
        replay,
    )
    return store.read(PREPARED_WINDOWS)


def _store_with_existing_windows(recording: Recording) -> Store:
    store = new_store(recording.spark)
    store.table(WINDOW_LEVELS).append(recording.read(WINDOW_LEVELS))
    return store
