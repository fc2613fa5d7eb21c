"""Pure-Python reference collector that processes one message at a time, used to verify the Spark jobs."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime

from fleetgauge.periods import from_micros
from fleetgauge.sensors import SENSORS, VALID_RANGE

INVALID_JSON = object()


def from_millis(millis: int) -> datetime:
    return from_micros(millis * 1000)


def decode(text: bytes | str) -> object:
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except ValueError:
        return INVALID_JSON


def integer(value: object, minimum: int = -(2**63)) -> int | None:
    return value if type(value) is int and minimum <= value < 2**63 else None


def number(value: object) -> float | None:
    return float(value) if type(value) in (int, float) and abs(value) < 1e308 else None


def select_fields(row: dict, *names: str, **extra: object) -> dict:
    return {name: row[name] for name in names} | extra


def classify_sequence(
    history: list[tuple[int, int | None]], capacity: int = 2000
) -> list[tuple[str, int]]:
    """Return each message's status and lost count, recomputed from all earlier messages of the same boot."""
    results, boot_messages = [], []
    for seq, uptime in history:
        max_seq, uptime_at_max_seq = max(
            boot_messages, key=lambda message: message[0], default=(seq, None)
        )
        higher_seqs = {seen_seq for seen_seq, _ in boot_messages if seen_seq > seq}
        conditions = {
            "first": not boot_messages,
            "restart": bool(higher_seqs)
            and None not in (uptime, uptime_at_max_seq)
            and uptime < uptime_at_max_seq,
            "duplicate": len(higher_seqs) < capacity
            and any(seen_seq == seq for seen_seq, _ in boot_messages),
            "out_of_order": bool(higher_seqs),
            "ok": seq - max_seq == 1,
            "gap": True,
        }
        status = next(name for name, matches in conditions.items() if matches)
        results.append((status, max(seq - max_seq - 1, 0)))
        boot_messages = [*([] if status == "restart" else boot_messages), (seq, uptime)]
    return results


@dataclass
class Collected:
    """Every output of the collector as a list of rows."""

    envelopes: list = field(default_factory=list)
    fields: list = field(default_factory=list)
    accepted: list = field(default_factory=list)
    dead_letters: list = field(default_factory=list)
    pongs: list = field(default_factory=list)
    events: list = field(default_factory=list)

    def stored(self) -> list[dict]:
        return [row for row in self.accepted if row["status"] != "duplicate"]

    def clocks(self) -> list[dict]:
        columns = (
            "msg_id",
            "event_time",
            "ts_source",
            "net_latency_ms",
            "clock_skew_ms",
        )
        return [select_fields(row, *columns) for row in self.accepted]

    def verdicts(self) -> list[dict]:
        return [
            select_fields(
                row, "msg_id", "device_id", "seq", "uptime_s", "status", "lost"
            )
            for row in self.accepted
        ]

    def readings(self) -> list[dict]:
        columns = (
            "msg_id",
            "device_id",
            "group_name",
            "ts_source",
            "event_time",
            "seq",
            "uptime_s",
            *VALID_RANGE,
        )
        return [
            select_fields(
                row,
                *columns,
                net_latency_ms=number(row["net_latency_ms"]),
                proc_latency_ms=row["proc_ms"],
            )
            for row in self.stored()
        ]

    def readings_table(self) -> list[dict]:
        return list({reading_key(row): row for row in self.readings()}.values())

    def latencies(self) -> list[dict]:
        rows = []
        for row in self.stored():
            if number(row["write_ms"]) is not None and row["write_ms"] >= 0:
                clock_net_ms = number(row["net_latency_ms"])
                components = {
                    "net_ms": (
                        clock_net_ms if row["rtt_ms"] is None else row["rtt_ms"] / 2
                    ),
                    "proc_ms": number(row["proc_ms"]),
                    "write_ms": row["write_ms"],
                }
                rows.append(
                    select_fields(
                        row,
                        "msg_id",
                        "device_id",
                        "seq",
                        event_time=from_millis(row["recv_ms"]),
                        **components,
                    )
                    | {
                        "clock_net_ms": clock_net_ms,
                        "clock_skew_ms": number(row["clock_skew_ms"]),
                    }
                    | {
                        "e2e_ms": (
                            None
                            if None in components.values()
                            else sum(components.values())
                        )
                    }
                )
        return rows

    def counters(self) -> list[dict]:
        statuses = [row["status"] for row in self.accepted]
        status_by_counter = {
            "duplicates": "duplicate",
            "gaps": "gap",
            "restarts": "restart",
            "out_of_order": "out_of_order",
        }
        return [
            {name: statuses.count(status) for name, status in status_by_counter.items()}
            | {
                "received": len(self.envelopes),
                "rejected": len(self.dead_letters),
                "stored": len(self.stored()),
            }
            | {"lost_packets": saturating_sum(row["lost"] for row in self.accepted)}
            | {"field_warnings": sum(len(row["faults"]) for row in self.stored())}
        ]

    def boots(self) -> list[dict]:
        boot_counts = defaultdict(int)
        rows_by_boot = defaultdict(list)
        for row in self.accepted:
            boot_counts[row["device_id"]] += row["status"] in ("first", "restart")
            rows_by_boot[row["device_id"], boot_counts[row["device_id"]]].append(row)
        return [
            {
                "device_id": device,
                "boot_no": boot_no,
                "first_recv_ms": rows[0]["recv_ms"],
                "messages": len(rows),
            }
            | {
                "duplicates": sum(row["status"] == "duplicate" for row in rows),
                "min_seq": min(seqs),
                "max_seq": max(seqs),
            }
            | {
                "reported_lost": sum(row["lost"] for row in rows),
                "never_arrived": max(seqs) - min(seqs) + 1 - len(seqs),
            }
            for (device, boot_no), rows in rows_by_boot.items()
            for seqs in [{row["seq"] for row in rows}]
        ]

    def tables(self) -> dict[str, list[dict]]:
        """Return the four raw tables, including all readings before the upsert."""
        return {
            "sensor_raw": self.readings(),
            "quality_event": self.events,
            "rejected_event": [
                select_fields(
                    row,
                    "msg_id",
                    "device_id",
                    kind=row["reason"],
                    event_time=from_millis(row["recv_ms"]),
                    event_count=1,
                )
                for row in self.dead_letters
            ],
            "latency_metrics": [row | {"kind": "write"} for row in self.latencies()]
            + [row | {"kind": "rtt"} for row in self.pongs],
        }


def reading_key(row: dict) -> tuple:
    return row["device_id"], row["group_name"], row["ts_source"], row["event_time"]


def saturating_sum(counts) -> int:
    return min(sum(count or 0 for count in counts), 2**63 - 1)


def collect(messages: list[dict]) -> Collected:
    outputs, rtt_by_device = Collected(), {}
    for message in sorted(messages, key=lambda row: (row["recv_ms"], row["msg_id"])):
        *levels, message_type = message["topic"].split("/")
        topic_device_id = "".join(levels[3:4])
        row = message | {
            "device_id": topic_device_id or "unknown",
            "group_name": "".join([*levels, message_type][2:3]),
        }
        row["payload_text"] = message["payload"].decode(errors="replace")
        match message_type if levels else None:
            case "status":
                outputs.events.append(
                    _build_event(row, "status_" + row["payload_text"])
                )
            case "pong" if (rtt_ms := _get_round_trip_ms(row)) is not None:
                rtt_by_device[row["device_id"]] = rtt_ms
                outputs.pongs.append(
                    select_fields(
                        row,
                        "msg_id",
                        "device_id",
                        event_time=from_millis(row["recv_ms"]),
                        rtt_ms=rtt_ms,
                    )
                )
            case "telemetry":
                _process_telemetry(outputs, row, topic_device_id, rtt_by_device)
    _add_sequence_statuses(outputs)
    return outputs


def _build_event(row: dict, kind: str, **details: object) -> dict:
    defaults = {"event_count": 1, "seq": None, "lost": None, "detail": None}
    return (
        select_fields(
            row,
            "msg_id",
            "device_id",
            kind=kind,
            event_time=from_millis(row["recv_ms"]),
        )
        | defaults
        | details
    )


def _get_round_trip_ms(row: dict) -> float | None:
    match decode(row["payload"]):
        case {"t": sent_ms} if number(sent_ms) is not None or (
            isinstance(sent_ms, str) and re.fullmatch("[0-9]+", sent_ms)
        ):
            elapsed_ms = row["recv_ms"] - int(sent_ms)
            return float(elapsed_ms) if elapsed_ms in range(60_000) else None
    return None


def _get_envelope_rejection_reason(body: object, topic_device_id: str) -> str | None:
    if not isinstance(body, dict):
        return "invalid_json" if body is INVALID_JSON else "not_object"
    payload_device_id = body.get("device_id")
    is_valid_id = isinstance(payload_device_id, str) and re.fullmatch(
        r"[\w-]{1,32}", payload_device_id, re.ASCII
    )
    errors = {
        "bad_device_id": not is_valid_id,
        "device_id_topic_mismatch": is_valid_id
        and topic_device_id not in ("", payload_device_id),
        "bad_seq": integer(body.get("seq"), 0) is None,
    }
    return ",".join(name for name, applies in errors.items() if applies) or None


def _validate_fields(body: dict) -> dict:
    values = {"uptime_s": integer(body.get("uptime_s", 0), 0)}
    warnings = ["bad_uptime"] * (values["uptime_s"] is None)
    for name, (low, high) in VALID_RANGE.items():
        value = number(body.get(name))
        values[name] = value if value is not None and low <= value <= high else None
        warnings += [f"{name}:wrong_type"] * isinstance(
            body.get(name), str | list | dict
        )
        warnings += [f"{name}:out_of_range({value})"] * (value != values[name])
    has_sensor_value = any(values[name] is not None for name in SENSORS)
    return values | {
        "faults": warnings,
        "warnings": ";".join(warnings),
        "accepted": has_sensor_value,
    }


def _resolve_event_time(recv_ms: int, device_ms: int | None) -> dict:
    offset = math.inf if device_ms is None else recv_ms - device_ms
    use_device_time = abs(offset) <= 30_000
    return {
        "offset": offset,
        "event_time": from_millis(device_ms if use_device_time else recv_ms),
        "ts_source": "device" if use_device_time else "gateway",
        "net_latency_ms": offset if use_device_time else None,
        "clock_skew_ms": offset if not use_device_time and offset < recv_ms else None,
    }


def _process_telemetry(
    outputs: Collected, row: dict, topic_device_id: str, rtt_by_device: dict
) -> None:
    body = decode(row["payload"])
    reason = _get_envelope_rejection_reason(body, topic_device_id)
    key_fields = {name: None if reason else body[name] for name in ("device_id", "seq")}
    outputs.envelopes.append(select_fields(row, "msg_id", reason=reason, **key_fields))
    if not reason:
        row |= _validate_fields(body)
        outputs.fields.append(
            select_fields(
                row, "msg_id", "uptime_s", *VALID_RANGE, "warnings", "accepted"
            )
        )
    if row.get("accepted"):
        time_fields = _resolve_event_time(row["recv_ms"], integer(body.get("ts")))
        outputs.accepted.append(
            row
            | key_fields
            | time_fields
            | {"rtt_ms": rtt_by_device.get(key_fields["device_id"])}
        )
    else:
        columns = ("msg_id", "recv_ms", "topic", "device_id", "payload_text")
        outputs.dead_letters.append(
            select_fields(row, *columns, reason=reason or "no_valid_sensor_value")
        )


def _add_sequence_statuses(outputs: Collected) -> None:
    rows_by_device = defaultdict(list)
    for row in outputs.accepted:
        rows_by_device[row["device_id"]].append(row)
    for rows in rows_by_device.values():
        results = classify_sequence([(row["seq"], row["uptime_s"]) for row in rows])
        for row, (status, lost) in zip(rows, results, strict=True):
            row.update(status=status, lost=lost)
            if status not in ("first", "ok"):
                outputs.events.append(
                    _build_event(
                        row,
                        status,
                        seq=row["seq"],
                        lost=None if status == "duplicate" else lost,
                    )
                )
            if row["faults"] and status != "duplicate":
                outputs.events.append(
                    _build_event(
                        row,
                        "field_dropped",
                        event_count=len(row["faults"]),
                        detail=row["warnings"],
                    )
                )
