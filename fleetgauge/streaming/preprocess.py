"""Incrementally update the processed table by recomputing only the windows that new readings can affect."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import in_range
from fleetgauge.functions.temporal import window_start
from fleetgauge.operators.outliers import MIN_DEVICE_VALUES
from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    PreparationSettings,
    prepare_readings,
)
from fleetgauge.operators.ranking import latest_n_per_group
from fleetgauge.operators.windows import filter_by_setting
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import broadcast_if_small, checkpoint, run_concurrently
from fleetgauge.schemas import (
    ARRIVED_READINGS,
    IMPUTED_FLAGS,
    PREPARED_WINDOWS,
    TableSpec,
)
from fleetgauge.sensors import SENSORS
from fleetgauge.sinks.store import Store
from fleetgauge.streaming.batches import start_foreach_batch

# The earliest window with a reading for each device.
FIRST_WINDOWS = TableSpec(
    "first_windows",
    {"device_id": "string", "first_window": "timestamp"},
    by_device=True,
)


def start_incremental_preprocess(
    readings: DataFrame,
    store: Store,
    progress: str,
    settings: PreparationSettings = JOB_SETTINGS,
    search_back: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Update the processed table after each batch to match a full recompute over all readings so far.

    Only devices in the batch are recomputed, from shortly before their earliest new reading, however late it arrives.
    Reads are pruned to the partitions for those devices and time ranges. The search for a resume point goes up to
    ``search_back`` before that reading; a device without one is fully recomputed. Only the scaled columns can differ
    from a full recompute, because they are fitted on the recomputed range.
    """
    tables = [
        store.table(spec)
        for spec in (ARRIVED_READINGS, FIRST_WINDOWS, PREPARED_WINDOWS)
    ]
    return start_foreach_batch(
        readings,
        progress,
        partial(_process_batch, store, settings, search_back),
        tables=tables,
    )


def _process_batch(
    store: Store,
    settings: PreparationSettings,
    search_back: timedelta,
    batch: DataFrame,
    load: str,
) -> None:
    readings_table = store.table(ARRIVED_READINGS)
    reprocessing_ranges, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(
            _compute_reprocessing_ranges(store, settings, batch, search_back)
        ),
        partial(readings_table.append, batch, load),
    )
    spans = reprocessing_ranges.selectExpr(
        "device_id", "read_from AS first", "timestamp(NULL) AS last"
    )
    device_count, readings, stored_windows = run_concurrently(
        store.spark,
        reprocessing_ranges.count,
        partial(readings_table.read_spans, spans),
        partial(_read_stored_windows, store, settings, spans),
    )
    if not device_count:
        return

    def filter_to_ranges(df: DataFrame, condition: str) -> DataFrame:
        return df.join(
            broadcast_if_small(reprocessing_ranges, device_count), "device_id"
        ).filter(condition)

    recomputed_windows = prepare_readings(
        filter_to_ranges(readings, "event_time >= read_from"), settings
    ).windows()
    updated_windows, stale_keys = run_concurrently(
        store.spark,
        *(
            partial(checkpoint, filter_to_ranges(df, "window_start >= rewrite_from"))
            for df in (recomputed_windows, stored_windows.select(*PREPARED_WINDOWS.key))
        ),
    )
    run_concurrently(
        store.spark,
        partial(
            store.table(PREPARED_WINDOWS).upsert, updated_windows, remove=stale_keys
        ),
        partial(
            store.table(FIRST_WINDOWS).append,
            reprocessing_ranges.filter("starts_earlier"),
        ),
    )


def _read_stored_windows(
    store: Store, settings: PreparationSettings, spans: DataFrame
) -> DataFrame:
    return filter_by_setting(
        store.table(PREPARED_WINDOWS).read_spans(spans),
        settings.rule,
        settings.outliers.method,
    )


def _compute_reprocessing_ranges(
    store: Store,
    settings: PreparationSettings,
    batch: DataFrame,
    search_back: timedelta,
) -> DataFrame:
    """For each device in the batch, return the first window to rewrite and the earlier window to start reading from.

    Distances are counted in *observed* windows: stored windows with no imputed values. Each contains a reading, so
    new readings can only change outlier flags within the outlier rule's ``reach`` in observed windows, and imputation
    never crosses one. The read starts earlier still, by the feature window frame plus another ``reach``. All of a
    device's windows are affected when it reports a sensor for the first time, or by any reading when the outlier
    bounds are computed over the full history.
    """
    outlier_radius = settings.outliers.reach
    context_rows = max(
        2 * outlier_radius + settings.feature_rows, settings.min_rows, MIN_DEVICE_VALUES
    )
    earliest_window_expr = (
        f"{window_start('min(event_time)', rule_seconds(settings.rule))} AS since"
    )
    has_sensor_exprs = (
        f"count_if({in_range(sensor)}) > 0 AS brings_{sensor}" for sensor in SENSORS
    )
    search_range_exprs = (
        f"timestamp_seconds(unix_seconds(since) - {int(search_back.total_seconds())}) AS first",
        "since AS last",
    )
    batch_summary = checkpoint(
        batch.groupBy("device_id")
        .agg(*exprs(earliest_window_expr, *has_sensor_exprs))
        .selectExpr("*", *search_range_exprs)
    )
    exclusion_conditions = [
        *IMPUTED_FLAGS,
        *(f"brings_{sensor} AND {sensor} IS NULL" for sensor in SENSORS),
    ]
    observed_windows = (
        _read_stored_windows(store, settings, batch_summary)
        .join(batch_summary, "device_id")
        .filter("window_start >= first")
        .filter(
            f"{settings.outliers.rolling} AND window_start < since AND NOT ({' OR '.join(exclusion_conditions)})"
        )
    )
    resume_points = (
        latest_n_per_group(
            observed_windows, ["device_id"], ["window_start"], context_rows
        )
        .filter(f"recency IN ({outlier_radius + 1}, {context_rows})")
        .groupBy("device_id")
        .agg(
            *exprs(
                "min(window_start) AS read_from", "max(window_start) AS rewrite_from"
            )
        )
        .filter("read_from < rewrite_from")
    )
    first_windows = (
        store.read(FIRST_WINDOWS)
        .groupBy("device_id")
        .agg(*exprs("min(first_window) AS known_since"))
    )
    return (
        batch_summary.join(first_windows, "device_id", "left")
        .join(resume_points, "device_id", "left")
        .selectExpr(
            "device_id",
            "least(since, known_since) AS first_window",
            "known_since IS NULL OR since < known_since AS starts_earlier",
            "coalesce(read_from, first_window) AS read_from",
            "coalesce(rewrite_from, first_window) AS rewrite_from",
        )
    )
