"""Stateless validation of message syntax, identity, values and clocks. Supports both batch and streaming."""

from pyspark.sql import DataFrame

from fleetgauge.functions import evaluate_once
from fleetgauge.functions.json_values import (
    integer_of,
    is_text_or_container,
    build_object_schema,
    number_of,
    text_of,
    with_flat_json,
    with_parsed_json,
)
from fleetgauge.functions.numeric import finite_or_null, in_range
from fleetgauge.operators.routing import ROUTES, filter_by_routes, route_messages
from fleetgauge.schemas import UNKNOWN_DEVICE, to_ddl, columns_of_type
from fleetgauge.sensors import SENSORS, VALID_RANGE

NO_SENSOR_VALUE = "no_valid_sensor_value"

# Valid device ID format, maximum offset of a trusted device clock, and timeout for a ping response.
_DEVICE_ID_PATTERN = r"\A[A-Za-z0-9_-]{1,32}\z"
_MAX_CLOCK_OFFSET_MS = 30_000
_PONG_TIMEOUT_MS = 60_000

# Fields of telemetry and pong payloads, with their expected types in a well-formed message.
_PAYLOAD_FIELDS = (
    columns_of_type("variant", "device_id", "uptime_s")
    | columns_of_type("bigint", "seq", "ts", "t")
    | columns_of_type("double", *VALID_RANGE)
)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each telemetry, status or pong message independently, returning one row per message.

    * Telemetry is ``accepted`` or has a rejection ``reason``. An invalid field is only nulled and listed in ``warnings``.
      ``event_ms`` is the device time if it is within tolerance of the arrival time, otherwise the arrival time.
    * A valid pong has ``rtt_ms``.
    * Status and rejected messages keep their ``payload_text``; rejected messages also keep their ``topic``.

    ``device_id`` is the device the message is attributed to. It comes from the topic, falling back to the payload
    if the message is accepted and to ``unknown`` otherwise.
    """
    routed = route_messages(filter_by_routes(messages, *ROUTES))
    validated_df = (
        routed.transform(_parse_payload_fields)
        .transform(_apply_validation_rules)
        .transform(_add_warnings)
        .transform(_resolve_event_time)
    )
    return validated_df.selectExpr(
        "msg_id",
        "recv_ms",
        "route",
        f"coalesce(topic_device, if(accepted, payload_device, '{UNKNOWN_DEVICE}')) AS device_id",
        "payload_device",
        "group_name",
        "accepted",
        "reason",
        "seq",
        "uptime_s",
        *VALID_RANGE,
        "warnings",
        "event_ms",
        "ts_source",
        "clock_offset_ms",
        "net_latency_ms",
        "clock_skew_ms",
        f"if(route = 'pong' AND _ping_age >= 0 AND _ping_age < {_PONG_TIMEOUT_MS}, _ping_age, NULL) AS rtt_ms",
        "proc_ms",
        "write_ms",
        "if(reason IS NULL, NULL, topic) AS topic",
        "if(reason IS NULL AND route <> 'status', NULL, make_valid_utf8(string(payload))) AS payload_text",
    )


def _parse_payload_fields(routed: DataFrame) -> DataFrame:
    """Parse payload fields into typed columns, with null where a field is missing or has the wrong JSON type."""
    json_df = routed.selectExpr(
        "*", "if(route = 'status', NULL, try_validate_utf8(string(payload))) AS _json"
    )
    flat_df = with_flat_json(json_df, "_json", to_ddl(_PAYLOAD_FIELDS))
    parsed_df = with_parsed_json(
        flat_df, "if(flat IS NULL, _json, NULL)", build_object_schema(*_PAYLOAD_FIELDS)
    )
    device_id, uptime = (
        f"coalesce(flat.{name}, body.{name})" for name in ("device_id", "uptime_s")
    )
    ping_digits = rf"regexp_extract({text_of('body.t')}, r'\A[0-9]+\z', 0)"
    ping_ms = f"coalesce(flat.t, {number_of('body.t', 'BIGINT')}, try_cast({ping_digits} AS BIGINT))"
    return parsed_df.selectExpr(
        "*",
        "if(flat IS NULL AND body IS NULL, if(is_json, 'not_object', 'invalid_json'), NULL) AS _unreadable",
        f"{text_of(device_id)} AS payload_device",
        f"coalesce(flat.seq, {integer_of('body.seq')}) AS seq",
        f"coalesce(flat.ts, {integer_of('body.ts')}) AS _device_ms",
        f"if({uptime} IS NULL, 0, {integer_of(uptime)}) AS _uptime_s",
        *(
            f"coalesce(flat.{name}, {number_of(f'body.{name}')}) AS _{name}"
            for name in VALID_RANGE
        ),
        f"try_subtract(recv_ms, {ping_ms}) AS _ping_age",
    )


def _apply_validation_rules(rows: DataFrame) -> DataFrame:
    device_id_error = f"""CASE
        WHEN payload_device IS NULL OR payload_device NOT RLIKE r'{_DEVICE_ID_PATTERN}' THEN 'bad_device_id'
        WHEN payload_device <> topic_device THEN 'device_id_topic_mismatch'
    END"""
    rejection_reason = f"""CASE
        WHEN route <> 'telemetry' THEN NULL
        WHEN _unreadable IS NOT NULL THEN _unreadable
        WHEN _faults <> '' THEN _faults
        WHEN coalesce({", ".join(SENSORS)}) IS NULL THEN '{NO_SENSOR_VALUE}'
    END"""
    return (
        rows.selectExpr(
            "*",
            "if(_uptime_s >= 0, _uptime_s, NULL) AS uptime_s",
            *(
                f"if({in_range(name, f'_{name}')}, _{name}, NULL) AS {name}"
                for name in VALID_RANGE
            ),
            f"concat_ws(',', {device_id_error}, if(seq >= 0, NULL, 'bad_seq')) AS _faults",
        )
        .selectExpr("*", evaluate_once(f"{rejection_reason} AS reason"))
        .selectExpr("*", "route = 'telemetry' AND reason IS NULL AS accepted")
    )


def _add_warnings(rows: DataFrame) -> DataFrame:
    def build_warning_expr(name: str) -> str:
        return f"""CASE
            WHEN {name} IS NOT NULL THEN NULL
            WHEN _{name} IS NOT NULL THEN concat('{name}:out_of_range(', {finite_or_null(f"_{name}")}, ')')
            WHEN {is_text_or_container(f"body.{name}")} THEN '{name}:wrong_type'
        END"""

    warning_exprs = [
        "if(uptime_s IS NULL, 'bad_uptime', NULL)",
        *map(build_warning_expr, VALID_RANGE),
    ]
    return rows.selectExpr(
        "*", f"concat_ws(';', {', '.join(warning_exprs)}) AS warnings"
    )


def _resolve_event_time(rows: DataFrame) -> DataFrame:
    is_clock_trusted = f"(clock_offset_ms >= -{_MAX_CLOCK_OFFSET_MS} AND clock_offset_ms <= {_MAX_CLOCK_OFFSET_MS})"
    return rows.selectExpr(
        "*", "try_subtract(recv_ms, _device_ms) AS clock_offset_ms"
    ).selectExpr(
        "*",
        f"if({is_clock_trusted}, _device_ms, recv_ms) AS event_ms",
        f"if({is_clock_trusted}, 'device', 'gateway') AS ts_source",
        f"if({is_clock_trusted}, clock_offset_ms, NULL) AS net_latency_ms",
        f"if(NOT {is_clock_trusted} AND _device_ms > 0, clock_offset_ms, NULL) AS clock_skew_ms",
    )
