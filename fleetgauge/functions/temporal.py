"""Epoch-based timestamp expressions whose results are independent of the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo

from fleetgauge.periods import to_micros

# Timestamps are 64-bit microsecond counts, covering about 292,000 years on either side of the epoch.
_MAX_EPOCH_MS = (2**63 - 1) // 1000


def timestamp_literal(dt: datetime) -> str:
    return f"timestamp_micros({to_micros(dt)})"


def window_index(time: str, window_seconds: int) -> str:
    """Return the number of whole windows between the epoch and ``time``."""
    return f"floor(unix_seconds({time}) / {window_seconds})"


def window_start_from_index(index: str, window_seconds: int) -> str:
    """Return the start timestamp of the window with the given index."""
    return f"timestamp_seconds(({index}) * {window_seconds})"


def window_start(time: str, window_seconds: int) -> str:
    return window_start_from_index(window_index(time, window_seconds), window_seconds)


def utc_date(time: str) -> str:
    return f"date_from_unix_date(int({window_index(time, 86400)}))"


def try_epoch_millis(epoch_ms: str) -> str:
    """Convert untrusted epoch milliseconds to a timestamp, or null if the value is out of range."""
    return f"if({epoch_ms} >= -{_MAX_EPOCH_MS} AND {epoch_ms} <= {_MAX_EPOCH_MS}, timestamp_millis({epoch_ms}), NULL)"


def seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def to_local_time(time: str, time_zone: str) -> str:
    """Convert ``time`` to local wall-clock time in the given time zone."""
    utc_time = f"timestampadd(MICROSECOND, unix_micros({time}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{ZoneInfo(time_zone).key}', {utc_time})"


def age_text(seconds: str) -> str:
    """Format an age for display: whole seconds below two minutes, otherwise whole minutes."""
    return f"if({seconds} < 120, concat(bigint(rint({seconds})), ' s'), concat(bigint(rint({seconds} / 60)), ' min'))"
