"""Parsing and representation of user-specified time ranges and durations."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
# Spark timestamps have a much wider range than Python datetimes.
_EARLIEST = datetime(2, 1, 1, tzinfo=UTC)
_LATEST = datetime(9999, 12, 31, tzinfo=UTC)
_UNIT_SECONDS = {"s": 1, "m": 60, "min": 60, "h": 3600, "d": 86400}
_FALLBACK_LOOKBACK = timedelta(minutes=60)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a datetime, clamped to a range that Python can represent."""
    return (
        _EPOCH
        + min(max(micros, to_micros(_EARLIEST)), to_micros(_LATEST)) * _MICROSECOND
    )


def parse_time(text: str) -> datetime:
    """Parse an RFC 3339 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text.upper())
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_lookback(text: str) -> timedelta:
    """Parse a lookback such as ``30m``, ``1h`` or ``2d``. Invalid input falls back to 60 minutes."""
    match = re.fullmatch(r"-?([0-9]+)([mhd])", text)
    return (
        timedelta(seconds=int(match[1]) * _UNIT_SECONDS[match[2]])
        if match
        else _FALLBACK_LOOKBACK
    )


def rule_seconds(rule: str) -> int:
    """Convert a window rule such as ``30s`` or ``5min`` to seconds. It must divide a day to align with midnight."""
    match = re.fullmatch(r"([1-9][0-9]*)(s|min|h|d)", rule)
    seconds = int(match[1]) * _UNIT_SECONDS[match[2]] if match else 0
    if not seconds or _UNIT_SECONDS["d"] % seconds:
        raise ValueError(
            f"window rule {rule!r} must look like 30s, 5min or 1h and divide 24 hours"
        )
    return seconds


def floor_time(timestamp: datetime, seconds: int) -> datetime:
    return timestamp - (timestamp - _EPOCH) % timedelta(seconds=seconds)


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, stop)``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    stop: datetime | None = None

    @classmethod
    def through(cls, first: datetime | None, last: datetime | None) -> Self:
        """Create a period from inclusive bounds."""
        return cls(first, last and last + _MICROSECOND)

    @classmethod
    def around_micros(cls, first: int | None, last: int | None) -> Self:
        """Create a period from inclusive epoch microseconds. A bound outside Python's range becomes unbounded."""
        bounds = (
            None if micros is None else from_micros(micros) for micros in (first, last)
        )
        return cls.through(
            *(None if bound in (_EARLIEST, _LATEST) else bound for bound in bounds)
        )

    @classmethod
    def parse(cls, start: str | None, stop: str | None, as_of: datetime) -> Self:
        """Parse a period from inclusive RFC 3339 bounds. ``start`` may also be a lookback from ``as_of``."""
        last = parse_time(stop) if stop else None
        if not start:
            return cls.through(None, last)
        if re.match(r"[0-9]{4}-", start):
            return cls.through(parse_time(start), last)
        return cls.through(as_of - parse_lookback(start), last or as_of)

    def covers(self, time: str) -> str:
        """Return a SQL range predicate on a timestamp column, using literals to allow predicate pushdown."""
        bounds = [(">=", self.start), ("<", self.stop)]
        predicates = [
            f"{time} {op} timestamp_micros({to_micros(bound)})"
            for op, bound in bounds
            if bound
        ]
        return f"({' AND '.join(predicates) or 'true'})"


ALL_TIME = Period()
