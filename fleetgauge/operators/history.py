"""Apply the real-time online status and alert rules to each device's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.temporal import seconds_between, window_index
from fleetgauge.operators.readings import OFFLINE_AFTER_SECONDS
from fleetgauge.operators.reshaping import unpivot_sensors
from fleetgauge.operators.slices import (
    SLICE_COLUMN,
    apply_window_across_slices,
    with_slice,
)
from fleetgauge.runtime import shuffle_partitions
from fleetgauge.sensors import ALERT_NAME, DEFAULT_THRESHOLDS, AlertThresholds


def sessionise(
    readings: DataFrame, gap_seconds: int = OFFLINE_AFTER_SECONDS
) -> DataFrame:
    """Group each device's readings into numbered online sessions, with the inactivity gap before each.

    A session gap cannot fit inside a window of ``gap_seconds``, so readings are pre-aggregated to one row per window.
    """
    window_spec = "(PARTITION BY device_id ORDER BY first_time)"
    spans = readings.groupBy(
        "device_id", *exprs(f"{window_index('event_time', gap_seconds)} AS _window")
    ).agg(
        *exprs(
            "min(event_time) AS first_time",
            "max(event_time) AS last_time",
            "count(DISTINCT event_time) AS readings",
        )
    )
    return (
        spans.selectExpr(
            "*",
            f"{seconds_between(f'lag(last_time) OVER {window_spec}', 'first_time')} AS _silence",
        )
        .selectExpr(
            "*",
            f"1 + count_if(_silence >= {gap_seconds:d}) OVER {window_spec} AS session_no",
        )
        .groupBy("device_id", "session_no")
        .agg(
            *exprs(
                "min(first_time) AS first_time",
                "max(last_time) AS last_time",
                "sum(readings) AS readings",
                "min_by(_silence, _window) AS silence_before_s",
            )
        )
    )


def find_alert_episodes(
    cleaned: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each episode of consecutive threshold breaches with its start time, worst value and cleared time.

    Episodes are detected per time slice. Only the first and last in a slice can cross a slice boundary, so only
    those two are merged per device and sensor.
    """
    series_keys = ["device_id", "sensor"]
    episode_parts = _filter_alert_and_clearing_values(cleaned, thresholds).selectExpr(
        *series_keys,
        SLICE_COLUMN,
        "event_time AS start_time",
        "if(_alert, event_time, NULL) AS last_time",
        "bigint(_alert) AS n_values",
        "if(_alert, sensor_value, NULL) AS worst_value",
        "if(_alert, NULL, event_time) AS cleared_time",
    )
    slice_episodes = _merge_episode_parts(
        episode_parts, [*series_keys, SLICE_COLUMN]
    ).filter("n_values > 0 OR _run = 0")
    regrouped = slice_episodes.selectExpr(
        "* EXCEPT (_run)",
        f"if(_run = 0 OR cleared_time IS NULL, NULL, {SLICE_COLUMN}) AS _inside",
    )
    return (
        _merge_episode_parts(regrouped, [*series_keys, "_inside"])
        .filter("n_values > 0")
        .drop("_inside", "_run")
    )


def _filter_alert_and_clearing_values(
    cleaned: DataFrame, thresholds: AlertThresholds
) -> DataFrame:
    """Keep threshold breaches, flagged as ``_alert``, and values that may clear an alert.

    A value may clear an alert if it directly follows a breach or is the first in its slice.
    """
    sliced = with_slice(cleaned.select("device_id", "event_time", *ALERT_NAME))
    # An explicit partition count stops Spark from coalescing slices that compress well but are expensive to sort.
    repartitioned = sliced.repartition(
        shuffle_partitions(cleaned.sparkSession), "device_id", SLICE_COLUMN
    )
    slice_window = f"(PARTITION BY device_id, {SLICE_COLUMN} ORDER BY event_time)"
    lagged = repartitioned.selectExpr(
        "*",
        *(
            f"lag({sensor}) IGNORE NULLS OVER {slice_window} AS {sensor}_previous"
            for sensor in ALERT_NAME
        ),
    )
    return (
        unpivot_sensors(
            lagged,
            ["device_id", "event_time", SLICE_COLUMN],
            ["previous"],
            list(ALERT_NAME),
        )
        .selectExpr("*", f"{thresholds.breached('sensor', 'sensor_value')} AS _alert")
        .filter(
            f"_alert OR previous IS NULL OR {thresholds.breached('sensor', 'previous')}"
        )
    )


def _merge_episode_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive parts of an episode, up to and including the part that clears it. ``_run`` is zero-based."""
    preceding_window = f"(PARTITION BY {', '.join(keys)} ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        parts.selectExpr("*", f"count(cleared_time) OVER {preceding_window} AS _run")
        .groupBy(*keys, "_run")
        .agg(
            *exprs(
                "min(start_time) AS start_time",
                "max(last_time) AS last_time",
                "sum(n_values) AS n_values",
                "if(sensor = 'temperature', max(worst_value), min(worst_value)) AS worst_value",
                "max(cleared_time) AS cleared_time",
            )
        )
    )


def compute_availability(quality_events: DataFrame) -> DataFrame:
    """Compute each device's online and offline time from its status events, up to the latest event in the table."""

    def with_next_status(df: DataFrame, window_spec: str) -> DataFrame:
        return df.selectExpr(
            "*", f"lead(struct(event_time, online)) OVER ({window_spec}) AS next"
        )

    status_events = (
        quality_events.filter("kind IN ('status_online', 'status_offline')")
        .selectExpr("device_id", "event_time", "kind = 'status_online' AS online")
        .distinct()
    )
    status_intervals = (
        apply_window_across_slices(
            with_slice(status_events),
            ["device_id"],
            "event_time, online",
            1,
            with_next_status,
        )
        .withColumn("_end", quality_events.selectExpr("max(event_time)").scalar())
        .selectExpr(
            "*",
            "unix_micros(coalesce(next.event_time, _end)) - unix_micros(event_time) AS micros",
        )
    )
    return status_intervals.groupBy("device_id").agg(
        *exprs(
            "sum(if(online, micros, 0)) / 1e6 AS online_s",
            "sum(if(online, 0, micros)) / 1e6 AS offline_s",
            "try_divide(sum(if(online, micros, 0)), sum(micros)) AS availability",
            "count_if(online AND NOT next.online) AS disconnects",
            "if(bool_or(online AND next IS NULL), 'online', 'offline') AS last_state",
        )
    )
