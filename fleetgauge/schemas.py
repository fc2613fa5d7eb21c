"""Schemas of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from fleetgauge.sensors import SENSORS

UNKNOWN_DEVICE = "unknown"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, key columns and time column.

    If ``by_device`` is set, the store buckets by device ID, so a device's rows for a given hour share one bucket.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    time: str | None = None
    by_device: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        return ("device_id",) if self.by_device else self.key

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)


def to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, dtype)


MESSAGES = TableSpec(
    "broker_messages",
    {"msg_id": "bigint", "topic": "string", "payload": "binary", "recv_ms": "bigint"}
    | columns_of_type("double", "proc_ms", "write_ms"),
    key=("msg_id",),
)
ARRIVAL_ORDER = ("recv_ms", "msg_id")

READINGS = TableSpec(
    "sensor_raw",
    {"write_id": "bigint"}
    | columns_of_type("string", "device_id", "group_name", "ts_source")
    | {"event_time": "timestamp", "seq": "bigint", "uptime_s": "bigint"}
    | columns_of_type("double", *SENSORS, "rssi", "net_latency_ms", "proc_latency_ms"),
    key=("device_id", "group_name", "ts_source", "event_time"),
    time="event_time",
)

# The key includes the source message ID so that events of the same kind in the same millisecond are not deduplicated.
_EVENT_KEY_TYPES = {
    "msg_id": "bigint",
    "kind": "string",
    "device_id": "string",
    "event_time": "timestamp",
}


def _event_table(name: str, fields: Mapping[str, str]) -> TableSpec:
    return TableSpec(
        name,
        _EVENT_KEY_TYPES | dict(fields),
        key=tuple(_EVENT_KEY_TYPES),
        time="event_time",
    )


QUALITY_EVENTS = _event_table(
    "quality_event",
    columns_of_type("bigint", "event_count", "seq", "lost") | {"detail": "string"},
)
REJECTIONS = _event_table("rejected_event", {"event_count": "bigint"})
LATENCY_METRICS = _event_table(
    "latency_metrics",
    {"seq": "bigint"}
    | columns_of_type(
        "double",
        "write_ms",
        "proc_ms",
        "net_ms",
        "clock_net_ms",
        "clock_skew_ms",
        "e2e_ms",
        "rtt_ms",
    ),
)
RAW_TABLES = (READINGS, QUALITY_EVENTS, REJECTIONS, LATENCY_METRICS)

WINDOW_SERIES_KEYS = ("device_id", "window_rule", "outlier_method")
WINDOW_LEVELS = TableSpec(
    "sensor_processed",
    columns_of_type("string", *WINDOW_SERIES_KEYS)
    | {"window_start": "timestamp"}
    | columns_of_type("double", *SENSORS)
    | columns_of_type("bigint", "n_samples", "n_outliers"),
    key=(*WINDOW_SERIES_KEYS, "window_start"),
    time="window_start",
    by_device=True,
)
IMPUTED_FLAGS = tuple(f"{sensor}_imputed" for sensor in SENSORS)
FEATURE_COLUMNS = (
    *(
        f"{sensor}_{suffix}"
        for sensor in SENSORS
        for suffix in ("rollmean", "rollstd", "delta")
    ),
    "dew_point",
)
SCALED_COLUMNS = tuple(
    f"{sensor}_{suffix}" for sensor in SENSORS for suffix in ("minmax", "z")
)

# WINDOW_LEVELS extended with derived columns, which read as null from files written without them.
PREPARED_WINDOWS = replace(
    WINDOW_LEVELS,
    types=dict(WINDOW_LEVELS.types)
    | columns_of_type("boolean", *IMPUTED_FLAGS)
    | columns_of_type("double", *FEATURE_COLUMNS, *SCALED_COLUMNS),
)
STORE_TABLES = (*RAW_TABLES, PREPARED_WINDOWS)

# A point represents a row of any raw table as a measurement name, tags, a timestamp and fields.
POINT_TAGS = ("device_id", "group_name", "ts_source", "kind")
_NON_FIELD_COLUMNS = {
    "write_id",
    "msg_id",
    "event_time",
    "window_start",
    *POINT_TAGS,
    *WINDOW_SERIES_KEYS,
}


def get_field_types(spec: TableSpec) -> dict[str, str]:
    """Return the types of the value columns, excluding columns that identify or order rows."""
    return {
        name: dtype
        for name, dtype in spec.types.items()
        if name not in _NON_FIELD_COLUMNS
    }


POINT_FIELDS = {
    name: dtype for spec in RAW_TABLES for name, dtype in get_field_types(spec).items()
}

FIELD_SERIES_KEYS = ("device_id", "measurement", "series_tag", "field_name")
FIELD_VALUES = TableSpec(
    "field_values",
    columns_of_type("string", *FIELD_SERIES_KEYS)
    | {"event_time": "timestamp", "field_value": "double"},
    key=(*FIELD_SERIES_KEYS, "event_time"),
    time="event_time",
)

BUFFERED_POINTS = TableSpec(
    "buffered_points",
    columns_of_type("string", "measurement", *POINT_TAGS)
    | {
        "event_time": "timestamp",
        "fields": "array<struct<field_name: string, number_value: double, text_value: string, integer: bigint>>",
    },
    key=("measurement", *POINT_TAGS, "event_time"),
    time="event_time",
)

# Buffered records whose time is outside the timestamp range, quarantined unmodified.
UNDATED_RECORDS = TableSpec(
    "undated_records", {"undated_record": "string"}, key=("undated_record",)
)

# Readings consumed by the streaming preparation and window average jobs, including duplicates.
ARRIVED_READINGS = replace(READINGS, name="arrived_readings", key=(), by_device=True)
AVERAGED_READINGS = replace(
    ARRIVED_READINGS,
    name="averaged_readings",
    types={
        name: READINGS.types[name]
        for name in ("write_id", "device_id", "event_time", *SENSORS)
    },
)
# These tables contain copies of raw rows, so retention and deletes on the raw tables also apply to them.
RAW_COPIES = (BUFFERED_POINTS, ARRIVED_READINGS, AVERAGED_READINGS)

DEVICE_STATES = TableSpec(
    "device_memories", {"device_id": "string", "memory": "binary"}, key=("device_id",)
)

DEAD_LETTERS = TableSpec(
    "dead_letters",
    columns_of_type("bigint", "msg_id", "recv_ms")
    | columns_of_type("string", "topic", "device_id", "reason", "payload_text"),
    key=("msg_id",),
)

POINT_LOG_LINES = TableSpec(
    "point_log", {"line_no": "bigint", "line_text": "string"}, key=("line_no",)
)
BUFFER_LINES = replace(POINT_LOG_LINES, name="buffer_lines")
CSV_FILES = TableSpec(
    "csv_files",
    {"file_id": "bigint", "device_id": "string", "csv_text": "string"},
    key=("file_id",),
)
