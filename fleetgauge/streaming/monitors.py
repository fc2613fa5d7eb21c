"""Streaming aggregations for alert states and quality counts. There is no watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions import exprs
from fleetgauge.operators import quality
from fleetgauge.operators.reshaping import nullify_non_finite_sensors, unpivot_sensors
from fleetgauge.schemas import TableSpec, columns_of_type
from fleetgauge.sensors import ALERT_NAME, DEFAULT_THRESHOLDS, AlertThresholds
from fleetgauge.sinks.store import Store
from fleetgauge.streaming.batches import start_upserting

ALERT_STATES = TableSpec(
    "alert_states",
    columns_of_type("string", "device_id", "sensor")
    | {"last_time": "timestamp", "last_value": "double", "in_alert": "boolean"},
    key=("device_id", "sensor"),
)
QUALITY_WINDOWS = TableSpec(
    "quality_windows",
    {"window_start": "timestamp"}
    | columns_of_type("string", "measurement", "kind")
    | columns_of_type("bigint", "occurrences", "event_count", "lost"),
    key=("window_start", "measurement", "kind"),
    time="window_start",
)


def start_threshold_alerts(
    readings: DataFrame,
    store: Store,
    progress: str,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Keep each device's latest finite temperature, humidity and distance, and whether it is in alert."""
    sensor_values = unpivot_sensors(
        nullify_non_finite_sensors(readings),
        ["device_id", "event_time", "write_id"],
        sensors=list(ALERT_NAME),
    )
    latest_values = sensor_values.groupBy("device_id", "sensor").agg(
        *exprs("max(struct(event_time, write_id, sensor_value)) AS latest")
    )
    alert_states = latest_values.selectExpr(
        "device_id",
        "sensor",
        "latest.event_time AS last_time",
        "latest.sensor_value AS last_value",
        f"{thresholds.breached('sensor', 'latest.sensor_value')} AS in_alert",
    )
    return start_upserting(alert_states, store.table(ALERT_STATES), progress)


def start_quality_windows(
    quality_events: DataFrame,
    rejections: DataFrame,
    store: Store,
    progress: str,
    rule: str = "5min",
) -> StreamingQuery:
    """Upsert fleet-wide counts per window and kind. State is one small row per group, regardless of fleet size."""
    counts = quality.count_events_per_window(
        quality.union_events(quality_events, rejections), rule
    )
    return start_upserting(counts, store.table(QUALITY_WINDOWS), progress)
