"""Pure-Python reference parsers for the file formats, used to verify the Spark readers."""

import csv
import math
import re
from datetime import UTC, datetime

from fleetgauge.schemas import POINT_FIELDS, POINT_TAGS
from fleetgauge.sensors import SENSORS
from tests.plain_collector import decode, from_millis, integer, number


def _text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _parse_float(cell: str) -> float | None:
    try:
        value = float(cell) if set(cell) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _parse_timestamp(cell: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", cell
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(cell)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def read_csv(files: list[dict]) -> list[dict]:
    rows = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        header, *lines = (
            next(csv.reader([line])) for line in re.split(r"\r?\n", file["csv_text"])
        )
        for line_no, cells in enumerate(lines, start=2):
            if cells and (event_time := _parse_timestamp(cells[0])):
                cells_by_column = dict(zip(header[1:], cells[1:], strict=False))
                device = "csv" if file["device_id"] is None else file["device_id"]
                rows.append(
                    {
                        "file_id": file["file_id"],
                        "line_no": line_no,
                        "device_id": device,
                        "event_time": event_time,
                    }
                    | {
                        sensor: _parse_float(cells_by_column.get(sensor, "").strip(" "))
                        for sensor in SENSORS
                    }
                )
    return rows


def parse_valid_points(lines: list[dict]) -> list[tuple[dict, dict]]:
    points = []
    for line in lines:
        match decode(line["line_text"]):
            case {
                "measurement": str(),
                "tags": dict(),
                "fields": dict(),
                "time_ms": time_ms,
            } as point:
                points += [(line, point)] * (integer(time_ms) is not None)
    return points


def read_log(lines: list[dict]) -> list[dict]:
    converters = {"bigint": integer, "double": number, "string": _text}
    return [
        {
            "line_no": line["line_no"],
            "measurement": point["measurement"],
            "event_time": from_millis(point["time_ms"]),
        }
        | {tag: _text(point["tags"].get(tag)) for tag in POINT_TAGS}
        | {
            name: converters[dtype](point["fields"].get(name))
            for name, dtype in POINT_FIELDS.items()
        }
        for line, point in parse_valid_points(lines)
    ]


class _Cursor:
    """Scans a record from left to right and raises ValueError if it is truncated."""

    def __init__(self, text: str) -> None:
        self.rest = text

    def until(self, delimiters: str, escapable: str = "") -> tuple[str, str]:
        token = ""
        while self.rest:
            character, self.rest = self.rest[0], self.rest[1:]
            if character in delimiters:
                return token, character
            if character == "\\" and self.rest.startswith(tuple(escapable)):
                character, self.rest = self.rest[0], self.rest[1:]
            token += character
        raise ValueError("cut")


def parse_record(record: str) -> tuple[str, dict, dict, int]:
    cursor, tags, fields = _Cursor(record), {}, {}
    measurement, delimiter = cursor.until(", ")
    while delimiter == ",":
        key, _ = cursor.until("=")
        tags[key], delimiter = cursor.until(", ", escapable=", =")
    while not fields or delimiter == ",":
        key, _ = cursor.until("=")
        value, delimiter = cursor.until(', "')
        if delimiter == '"':
            fields[key], _ = cursor.until('"', escapable='"\\')
            _, delimiter = cursor.until(", ")
        elif (parsed := _parse_float(value.removesuffix("i"))) is not None:
            fields[key] = parsed
        else:
            raise ValueError(value)
    return measurement, tags, fields, int(cursor.rest)


def read_buffer(lines: list[dict]) -> list[dict]:
    points = {}
    for line in sorted(lines, key=lambda line: line["line_no"]):
        try:
            measurement, tags, fields, millis = parse_record(
                _text(decode(line["line_text"])) or ""
            )
        except ValueError:
            continue
        points[
            measurement, *(tags.get(tag, "") for tag in POINT_TAGS), from_millis(millis)
        ] = fields
    return [
        dict(zip(("measurement", *POINT_TAGS, "event_time"), point_key, strict=True))
        | {
            "field_name": name,
            "number_value": number(value),
            "text_value": _text(value),
        }
        for point_key, fields in points.items()
        for name, value in fields.items()
    ]
