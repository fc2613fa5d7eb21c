"""Partition layout for store tables: ``utc_day=<date>/part=<slot start hour>-<bucket>``.

Each day has a fixed number of partitions. A day is split into up to 24 time slots of whole hours; beyond that, each
hour is split into hash buckets. A row's partition is computed from its own values, so no lookup is needed, and
partition names sort chronologically. Tables without a time column are partitioned by bucket only.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import SparkSession

from fleetgauge.functions.temporal import timestamp_literal, utc_date, window_index
from fleetgauge.periods import Period, floor_time, to_micros
from fleetgauge.schemas import TableSpec

DAY, PART = "utc_day", "part"
PARTITIONS_PER_DAY_SETTING = "spark.fleetgauge.partitionsPerDay"

_SLOT_HOURS = (24, 12, 8, 6, 4, 3, 2, 1)
_MIN_DEFAULT_PARTITIONS = 3
_CORES_PER_PARTITION = 4
# A faulty clock can report any timestamp. Values outside these bounds are clamped to the first or last slot.
_EARLIEST = datetime(1900, 1, 1, tzinfo=UTC)
_LATEST = datetime(9999, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Layout:
    """Slot length in hours and number of buckets per slot. A table's layout is fixed at creation."""

    hours: int
    buckets: int

    @classmethod
    def for_new_table(cls, spark: SparkSession) -> Self:
        """Derive a layout from ``spark.fleetgauge.partitionsPerDay``, whose default scales with cluster size."""
        default = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_PARTITION,
            _MIN_DEFAULT_PARTITIONS,
        )
        target_count = max(
            int(spark.conf.get(PARTITIONS_PER_DAY_SETTING, str(default))), 1
        )
        return cls(
            next((hours for hours in _SLOT_HOURS if 24 // hours >= target_count), 1),
            math.ceil(target_count / 24),
        )

    @classmethod
    def parse(cls, text: str) -> Self:
        return cls(**json.loads(text))

    def __str__(self) -> str:
        return json.dumps(vars(self))

    def columns(self, spec: TableSpec) -> list[str]:
        """Return SQL expressions for the partition columns."""
        if not spec.time:
            return [f"{self.bucket(spec)} AS {PART}"]
        day, hour = self._day_and_hour(spec.time)
        return [
            f"{day} AS {DAY}",
            f"concat({hour}, '-', {self.bucket(spec)}) AS {PART}",
        ]

    def bucket(self, spec: TableSpec) -> str:
        return (
            f"string(pmod(xxhash64({', '.join(spec.bucket_columns)}), {self.buckets}))"
        )

    def slot(self, time: str) -> str:
        """Return a SQL expression for the slot containing ``time``: the partition path without its bucket suffix."""
        day, hour = self._day_and_hour(time)
        return f"concat('{DAY}=', {day}, '/{PART}=', {hour})"

    def edge_slots(self, period: Period) -> tuple[str, str]:
        """Return the first and last slot names overlapping ``period``. Unbounded ends sort before or after all names."""
        first_slot = self._slot_name(period.start) if period.start else ""
        return first_slot, (
            self._slot_name(period.stop - timedelta.resolution) if period.stop else "~"
        )

    def _slot_name(self, timestamp: datetime) -> str:
        start = floor_time(
            min(max(timestamp, _EARLIEST), _LATEST).astimezone(UTC), self.hours * 3600
        )
        return f"{DAY}={start:%Y-%m-%d}/{PART}={start:%H}"

    def _day_and_hour(self, time: str) -> tuple[str, str]:
        clamped_time = f"least(greatest({time}, {timestamp_literal(_EARLIEST)}), {timestamp_literal(_LATEST)})"
        hour = (
            f"pmod({window_index(clamped_time, self.hours * 3600)} * {self.hours}, 24)"
        )
        return utc_date(clamped_time), f"lpad(string({hour}), 2, '0')"


def time_range_predicate(time: str, timestamps_us: Iterable[int | None]) -> str:
    """Build a SQL predicate for Parquet pushdown that matches nulls and at least the range of ``timestamps_us``."""
    non_null_us = [ts for ts in timestamps_us if ts is not None]
    if not non_null_us:
        return f"{time} IS NULL"
    min_us = min(non_null_us)
    max_us = max(non_null_us)
    earliest_us = to_micros(_EARLIEST)
    latest_us = to_micros(_LATEST)
    lower_bound = (
        f"{time} >= timestamp_micros({min(min_us, latest_us)})"
        if min_us > earliest_us
        else "true"
    )
    upper_bound = (
        f"{time} <= timestamp_micros({max(max_us, earliest_us)})"
        if max_us < latest_us
        else "true"
    )
    return f"{time} IS NULL OR {lower_bound} AND {upper_bound}"


def parse_slot_and_bucket(folder: str) -> tuple[str, str]:
    slot, _, bucket = folder.rpartition("-")
    return slot, bucket


def get_day_folder(folder: str) -> str:
    """Return the day directory of a partition path or slot name."""
    return folder.partition("/")[0]
