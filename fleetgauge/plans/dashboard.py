"""Queries for a monitoring dashboard. Each panel is a DataFrame for a front end to render."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import capacity, latency, quality, readings, windows
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.plans.maintenance import DEFAULT_RETENTION, Retention
from fleetgauge.schemas import (
    LATENCY_METRICS,
    PREPARED_WINDOWS,
    QUALITY_EVENTS,
    RAW_TABLES,
    READINGS,
    REJECTIONS,
    STORE_TABLES,
    UNKNOWN_DEVICE,
    WINDOW_LEVELS,
    TableSpec,
)
from fleetgauge.sensors import DEFAULT_THRESHOLDS, SENSORS, AlertThresholds
from fleetgauge.sources.tables import Source


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panels over one source, filtered by period and optionally by device.

    ``as_of`` is the reference time for computing ages; it defaults to the timestamp of the latest reading.
    ``rule`` and ``outlier_method`` select the preparation run to chart, and ``sensor`` selects one of its series.
    """

    source: Source
    period: Period = ALL_TIME
    device: str | None = None
    as_of: datetime | None = None
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS
    retention: Retention = DEFAULT_RETENTION
    rule: str = "30s"
    outlier_method: str = "iqr"
    sensor: str | None = None

    def devices(self) -> DataFrame:
        """Return the devices with stored readings, in sorted order."""
        return readings.list_devices(self._read(READINGS))

    def raw(self) -> DataFrame:
        """Return the stored readings."""
        return readings.select_measurements(self._stored())

    def realtime(self) -> DataFrame:
        """Return each device's live state and alerts."""
        as_of = self.as_of or readings.get_max_timestamp(
            self.source.read(READINGS, self.period)
        )
        return readings.get_live_state(self._stored(), as_of, self.thresholds)

    def latest_readings(self) -> DataFrame:
        """Return the latest 20 readings per device."""
        return readings.get_latest_readings(self._stored())

    def latest_changes(self) -> DataFrame:
        """Return each sensor's latest value and its delta."""
        return readings.latest_changes(self._stored())

    def processed(self) -> DataFrame:
        """Return window, sample and outlier counts per device and preparation setting."""
        return windows.window_totals(self._read(WINDOW_LEVELS))

    def latest_windows(self) -> DataFrame:
        """Return the latest 50 windows per device and preparation setting."""
        return windows.get_latest_windows(self._read(WINDOW_LEVELS))

    def processed_series(self) -> DataFrame:
        """Return every prepared value with its rolling mean, delta and min-max value."""
        return windows.feature_series(
            self._charted(PREPARED_WINDOWS), [self.sensor] if self.sensor else SENSORS
        )

    def markers(self) -> DataFrame:
        """Return the raw values that deviate strongly from their nearest processed window."""
        return windows.find_window_deviations(
            self._stored(), self._charted(WINDOW_LEVELS)
        )

    def latency(self) -> DataFrame:
        """Return each device's end-to-end latency and latest clock skew."""
        return latency.summarise_device_latency(self._read(LATENCY_METRICS))

    def latency_components(self) -> DataFrame:
        """Return each device's latency by component."""
        return latency.summarise_device_components(self._read(LATENCY_METRICS))

    def latency_series(self) -> DataFrame:
        """Return the end-to-end latency time series."""
        return latency.get_end_to_end_series(self._read(LATENCY_METRICS))

    def latency_timeline(self) -> DataFrame:
        """Return end-to-end latency aggregated per minute."""
        return latency.summarise_latency_per_minute(self._read(LATENCY_METRICS))

    def latency_histogram(self) -> DataFrame:
        """Return the histogram of end-to-end latency."""
        return latency.compute_histogram(self._read(LATENCY_METRICS))

    def quality(self) -> DataFrame:
        """Summarize stored readings, packet loss, duplicates and rejections per device."""
        return quality.summarize_devices(self._stored(), self._events())

    def quality_by_kind(self) -> DataFrame:
        """Return event counts per device and kind."""
        return quality.count_by_device_and_kind(self._read(READINGS), self._events())

    def event_feed(self) -> DataFrame:
        """Return quality events and rejections in time order."""
        return quality.build_event_feed(self._events())

    def storage(self) -> DataFrame:
        """Return the point count, field value count, retention and size in bytes of each unfiltered table."""
        usage_dfs = (
            self.source.usage(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                f"'{'raw' if spec in RAW_TABLES else 'processed'}' AS bucket",
                f"{self.retention.days(spec):d} AS retention_days",
                "*",
            )
            for spec in STORE_TABLES
        )
        return reduce(DataFrame.union, usage_dfs)

    def storage_forecast(self) -> DataFrame:
        """Forecast storage usage over the retention period from each device's write rate."""
        return capacity.forecast_storage(self._stored(), self.retention.raw_days)

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.source.read(spec, self.period, self.device)

    def _stored(self) -> DataFrame:
        return self.source.stored_readings(self.period, self.device)

    def _charted(self, spec: TableSpec) -> DataFrame:
        return windows.filter_by_setting(
            self._read(spec), self.rule, self.outlier_method
        )

    def _events(self) -> DataFrame:
        events = quality.union_events(
            *(
                self.source.read(spec, self.period)
                for spec in (QUALITY_EVENTS, REJECTIONS)
            )
        )
        return (
            events
            if self.device is None
            else events.filter(F.col("device_id").isin(self.device, UNKNOWN_DEVICE))
        )


PANELS = {
    name: panel
    for name, panel in vars(Dashboard).items()
    if callable(panel) and not name.startswith("_")
}
