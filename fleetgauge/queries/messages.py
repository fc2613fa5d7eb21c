"""Queries that run individual collector stages on the captured messages."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import collection
from fleetgauge.operators.quality import loss_by_boot
from fleetgauge.operators.routing import filter_by_routes, summarize_route_traffic
from fleetgauge.operators.tracking import track_messages
from fleetgauge.operators.validation import NO_SENSOR_VALUE, validate_messages
from fleetgauge.queries.recording import Recording, new_export_path
from fleetgauge.schemas import MESSAGES
from fleetgauge.sensors import VALID_RANGE
from fleetgauge.sinks.exports import read_dead_letters, write_dead_letters

_VALID_ENVELOPE = f"(reason IS NULL OR reason = '{NO_SENSOR_VALUE}')"


def _read_routed_messages(
    spark: SparkSession, data_dir: str, *routes: str
) -> DataFrame:
    return filter_by_routes(Recording(spark, data_dir).messages(), *routes)


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message traffic per device and route."""
    return summarize_route_traffic(Recording(spark, data_dir).read(MESSAGES))


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each telemetry message's syntax, device ID and sequence number, and report any rejection reason."""
    return validate_messages(
        _read_routed_messages(spark, data_dir, "telemetry")
    ).selectExpr(
        "msg_id",
        f"if({_VALID_ENVELOPE}, NULL, reason) AS reason",
        f"if({_VALID_ENVELOPE}, payload_device, NULL) AS device_id",
        f"if({_VALID_ENVELOPE}, seq, NULL) AS seq",
    )


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check field types and ranges in messages with a valid envelope; return valid values and warnings for the rest."""
    validated = validate_messages(_read_routed_messages(spark, data_dir, "telemetry"))
    return validated.filter(_VALID_ENVELOPE).select(
        "msg_id", "uptime_s", *VALID_RANGE, "warnings", "accepted"
    )


def arbitrate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each accepted message's event time to either its device timestamp or its arrival time."""
    accepted = validate_messages(
        _read_routed_messages(spark, data_dir, "telemetry")
    ).filter("accepted")
    return accepted.selectExpr(
        "msg_id",
        "timestamp_millis(event_ms) AS event_time",
        "ts_source",
        "net_latency_ms",
        "clock_skew_ms",
    )


def sequence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's per-device sequence status and the number of packets lost before it."""
    return collection.verdicts(
        track_messages(_read_routed_messages(spark, data_dir, "telemetry"), carry=())
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected telemetry messages to JSON Lines dead-letter files and read them back."""
    export_path = new_export_path(spark)
    rejected = collection.dead_letters(
        validate_messages(_read_routed_messages(spark, data_dir, "telemetry"))
    )
    write_dead_letters(rejected, export_path, "capture")
    return read_dead_letters(spark, export_path)


def derive_quality_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quality events for duplicates, gaps, reboots, dropped fields and connection changes."""
    tracked = track_messages(
        _read_routed_messages(spark, data_dir, "telemetry", "status"),
        collection.QUALITY_INPUTS,
    )
    return collection.quality_events(tracked)


def pong_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract network round-trip times from the devices' ping responses."""
    return collection.extract_round_trip_times(
        validate_messages(_read_routed_messages(spark, data_dir, "pong"))
    )


def latency_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stored reading's end-to-end latency into network, validation and write time."""
    tracked = track_messages(
        _read_routed_messages(spark, data_dir, "telemetry", "pong"),
        collection.LATENCY_INPUTS,
    )
    return collection.compute_write_latencies(tracked)


def boot_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and actual packet loss per device and boot session."""
    return loss_by_boot(
        track_messages(_read_routed_messages(spark, data_dir, "telemetry"), carry=())
    )
