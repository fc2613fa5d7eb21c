"""Collector outputs, built as projections or aggregations of validated or tracked messages."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetgauge.functions.numeric import MAX_BIGINT, finite_or_null, total
from fleetgauge.schemas import DEAD_LETTERS, LATENCY_METRICS, QUALITY_EVENTS, READINGS
from fleetgauge.sensors import VALID_RANGE

_log = logging.getLogger(__name__)

# Validated columns required by ``compute_write_latencies`` and ``quality_events``, beyond those tracking always keeps.
LATENCY_INPUTS = ("proc_ms", "write_ms", "net_latency_ms", "clock_skew_ms")
QUALITY_INPUTS = ("route", "warnings", "payload_text")
COUNTER_INPUTS = ("route", "reason", "warnings")

_IS_NOT_DUPLICATE = "status <> 'duplicate'"
_ARRIVAL_TIME_EXPR = "timestamp_millis(recv_ms) AS event_time"
_WARNING_COUNT = "if(warnings = '', 0L, size(split(warnings, ';')))"

COUNTERS = {
    "received": "count_if(route = 'telemetry')",
    "rejected": "count(reason)",
    "duplicates": "count_if(status = 'duplicate')",
    "gaps": "count_if(status = 'gap')",
    "restarts": "count_if(status = 'restart')",
    "out_of_order": "count_if(status = 'out_of_order')",
    "lost_packets": total("lost"),
    "field_warnings": f"coalesce(sum({_WARNING_COUNT}) FILTER (WHERE {_IS_NOT_DUPLICATE}), 0)",
    "stored": f"count_if({_IS_NOT_DUPLICATE})",
}


def verdicts(tracked: DataFrame) -> DataFrame:
    """Return the sequence status of each accepted message."""
    return tracked.filter("status IS NOT NULL").select(
        "msg_id", "device_id", "seq", "uptime_s", "status", "lost"
    )


def readings(tracked: DataFrame) -> DataFrame:
    """Return one reading per accepted, non-duplicate message, using the message ID as ``write_id``."""
    return tracked.filter(_IS_NOT_DUPLICATE).selectExpr(
        "msg_id AS write_id",
        "device_id",
        "group_name",
        "ts_source",
        "timestamp_millis(event_ms) AS event_time",
        "seq",
        "uptime_s",
        *VALID_RANGE,
        "double(net_latency_ms) AS net_latency_ms",
        "proc_ms AS proc_latency_ms",
        "recv_ms",
    )


def deduplicate_by_latest_arrival(readings_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``readings`` on the table key, keeping the latest arrival."""
    # Put the timestamp first because it resolves nearly every sort comparison on its own.
    partition_keys = ", ".join(dict.fromkeys((READINGS.time, *READINGS.key)))
    replaced_expr = f"lead(true) OVER (PARTITION BY {partition_keys} ORDER BY recv_ms, write_id) AS _replaced"
    value_cols = (name for name in READINGS.columns if name not in READINGS.key)
    return (
        readings_df.selectExpr("*", replaced_expr)
        .filter("_replaced IS NULL")
        .select(*READINGS.key, *value_cols)
    )


def quality_events(tracked: DataFrame) -> DataFrame:
    """Return events for sequence anomalies, dropped fields and connection changes, up to two per message."""
    status_event = """struct(
        if(route = 'status', concat('status_', payload_text), if(status IN ('first', 'ok'), NULL, status)) AS kind,
        1L AS event_count, seq, if(status <> 'duplicate', lost, NULL) AS lost, string(NULL) AS detail)"""
    field_dropped_event = f"""struct(
        if({_IS_NOT_DUPLICATE} AND warnings <> '', 'field_dropped', NULL) AS kind,
        {_WARNING_COUNT} AS event_count, bigint(NULL) AS seq, bigint(NULL) AS lost, warnings AS detail)"""
    return (
        tracked.filter("route = 'status' OR status <> 'ok' OR warnings <> ''")
        .selectExpr(
            "msg_id",
            "device_id",
            _ARRIVAL_TIME_EXPR,
            f"inline(array({status_event}, {field_dropped_event}))",
        )
        .filter("kind IS NOT NULL")
        .select(QUALITY_EVENTS.columns)
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their rejection reason and full payload text."""
    return validated.filter("reason IS NOT NULL").select(DEAD_LETTERS.columns)


def rejections(validated: DataFrame) -> DataFrame:
    """Return one event per rejected message, using the rejection reason as ``kind``."""
    return dead_letters(validated).selectExpr(
        "msg_id", "reason AS kind", "device_id", _ARRIVAL_TIME_EXPR, "1L AS event_count"
    )


def extract_round_trip_times(validated: DataFrame) -> DataFrame:
    """Return the round-trip time (RTT) of each valid pong."""
    return validated.filter("rtt_ms IS NOT NULL").selectExpr(
        "msg_id", "device_id", _ARRIVAL_TIME_EXPR, "double(rtt_ms) AS rtt_ms"
    )


def compute_write_latencies(tracked: DataFrame) -> DataFrame:
    """Compute end-to-end latency per successfully written reading, split into network, processing and write time.

    Network time is half the latest RTT when available, because that does not depend on the device clock.
    """
    written = tracked.filter(
        f"{_IS_NOT_DUPLICATE} AND {finite_or_null('write_ms')} >= 0"
    )
    return written.selectExpr(
        "msg_id",
        "device_id",
        "seq",
        _ARRIVAL_TIME_EXPR,
        f"{finite_or_null('proc_ms')} AS proc_ms",
        "write_ms",
        "double(net_latency_ms) AS clock_net_ms",
        "double(clock_skew_ms) AS clock_skew_ms",
        "coalesce(last_rtt_ms / 2, net_latency_ms) AS net_ms",
    ).selectExpr("*", "net_ms + proc_ms + write_ms AS e2e_ms")


def latency_metrics(tracked: DataFrame) -> DataFrame:
    """Union write latencies and round-trip times into the metrics table schema."""
    writes = compute_write_latencies(tracked).selectExpr("*", "'write' AS kind")
    round_trips = extract_round_trip_times(tracked).selectExpr("*", "'rtt' AS kind")
    return writes.unionByName(round_trips, allowMissingColumns=True).select(
        LATENCY_METRICS.columns
    )


def counters(tracked: DataFrame) -> DataFrame:
    """Return one row of counter totals. Each received telemetry message counts as rejected, duplicate or stored."""
    return tracked.selectExpr(*(f"{sql} AS {name}" for name, sql in COUNTERS.items()))


def warn_if_saturated(totals: Mapping[str, int]) -> None:
    """Warn if a counter has reached ``MAX_BIGINT``. One corrupt sequence number can saturate ``lost_packets``."""
    if saturated := [name for name, count in totals.items() if count == MAX_BIGINT]:
        _log.warning(
            "%s has reached the largest 64-bit number and stays there",
            " and ".join(saturated),
        )
