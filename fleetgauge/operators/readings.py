"""Views of stored readings: deduplicated writes, latest values and each device's live state."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import finite_or_null, nan_to_null
from fleetgauge.functions.temporal import (
    age_text,
    timestamp_literal,
    seconds_between,
    to_local_time,
)
from fleetgauge.operators.ranking import latest_n_per_group, add_global_row_number
from fleetgauge.operators.reshaping import nullify_non_finite_sensors, unpivot_sensors
from fleetgauge.periods import from_micros
from fleetgauge.schemas import READINGS
from fleetgauge.sensors import (
    ALERT_NAME,
    DEFAULT_THRESHOLDS,
    SENSORS,
    VALID_RANGE,
    AlertThresholds,
)

# A device with no readings for this long is considered offline.
OFFLINE_AFTER_SECONDS = 30
DISPLAY_ZONE = "Asia/Ho_Chi_Minh"

_READING_ORDER = ("event_time", "write_id")


def get_max_timestamp(df: DataFrame, time: str = "event_time") -> datetime:
    """Return the latest timestamp in ``df``, or the epoch if there is none. Serves as "now" for recorded data."""
    return from_micros(
        df.selectExpr(f"coalesce(unix_micros(max({time})), 0)").first()[0]
    )


def deduplicate_writes(writes_df: DataFrame) -> DataFrame:
    """Keep one entire row per reading key: the one with the highest ``write_id`` (last write wins)."""
    latest_value_aggs = (
        f"max_by({name}, write_id) AS {name}"
        for name in READINGS.columns
        if name not in READINGS.key
    )
    return (
        writes_df.groupBy(*READINGS.key)
        .agg(*exprs(*latest_value_aggs))
        .selectExpr(*READINGS.columns)
    )


def select_measurements(readings_df: DataFrame) -> DataFrame:
    """Select each reading's key, sequence number and measurements, replacing NaN with null."""
    return readings_df.selectExpr(
        *READINGS.key,
        "seq",
        *(f"{nan_to_null(name)} AS {name}" for name in VALID_RANGE),
    )


def list_devices(readings_df: DataFrame) -> DataFrame:
    """List the devices with the time of their latest reading, numbered in ``device_id`` order."""
    devices_df = readings_df.groupBy("device_id").agg(
        *exprs("max(event_time) AS last_time")
    )
    return add_global_row_number(devices_df, ["device_id"], "list_position")


def get_latest_readings(
    readings_df: DataFrame, limit: int = 20, time_zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return each device's latest readings, with their local time in ``time_zone``."""
    return latest_n_per_group(
        readings_df, ["device_id"], _READING_ORDER, limit
    ).selectExpr(
        "device_id",
        "recency",
        "event_time",
        f"{to_local_time('event_time', time_zone)} AS local_time",
        "seq",
        *(
            f"{nan_to_null(name)} AS {name}"
            for name in (*VALID_RANGE, "net_latency_ms")
        ),
    )


def latest_changes(readings_df: DataFrame) -> DataFrame:
    """Return the latest finite value per device and sensor, with its delta from the previous finite value."""
    sensor_values_df = unpivot_sensors(
        nullify_non_finite_sensors(readings_df), ["device_id", *_READING_ORDER]
    )
    return (
        latest_n_per_group(sensor_values_df, ["device_id", "sensor"], _READING_ORDER, 2)
        .groupBy("device_id", "sensor")
        .agg(
            *exprs(
                "max(event_time) AS last_time",
                "max(if(recency = 1, sensor_value, NULL)) AS last_value",
                "max(if(recency = 2, sensor_value, NULL)) AS previous_value",
            )
        )
        .selectExpr("*", "coalesce(last_value - previous_value, 0D) AS delta")
    )


def get_live_state(
    readings_df: DataFrame,
    as_of: datetime,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each device's time since its last reading, online status, latest finite sensor values and alerts."""
    sort_key = f"struct({', '.join(_READING_ORDER)})"
    latest_df = readings_df.groupBy("device_id").agg(
        *exprs(
            "max(event_time) AS last_time",
            f"{seconds_between('max(event_time)', timestamp_literal(as_of))} AS age_s",
            *(f"max_by({name}, {sort_key}) AS {name}" for name in ("seq", "rssi")),
            *(
                f"max_by({name}, {sort_key}) FILTER (WHERE {finite_or_null(name)} IS NOT NULL) AS {name}"
                for name in SENSORS
            ),
        )
    )
    return latest_df.selectExpr(
        "device_id",
        "last_time",
        "age_s",
        f"age_s < {OFFLINE_AFTER_SECONDS} AS online",
        f"{age_text('age_s')} AS age_text",
        "seq",
        "rssi",
        *SENSORS,
        *(
            f"{thresholds.breached(repr(sensor), sensor)} AS {alert}"
            for sensor, alert in ALERT_NAME.items()
        ),
    )
