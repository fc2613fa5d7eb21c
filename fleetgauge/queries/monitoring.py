"""Queries for dashboard panels and fleet reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import history, latency, quality
from fleetgauge.operators.readings import deduplicate_writes
from fleetgauge.plans import reports
from fleetgauge.plans.dashboard import Dashboard
from fleetgauge.queries.recording import Recording, new_export_path
from fleetgauge.schemas import LATENCY_METRICS, QUALITY_EVENTS, RAW_TABLES, READINGS


def _dashboard(
    spark: SparkSession, data_dir: str, lookback: str | None = None
) -> Dashboard:
    recording = Recording(spark, data_dir)
    return (
        Dashboard(recording, recording.last(lookback))
        if lookback
        else Dashboard(recording)
    )


def active_devices(
    spark: SparkSession, data_dir: str, lookback: str = "24h"
) -> DataFrame:
    """Return the devices with a stored reading in the lookback period, in sorted order."""
    return _dashboard(spark, data_dir, lookback).devices()


def raw_range_scan(
    spark: SparkSession, data_dir: str, lookback: str = "1h"
) -> DataFrame:
    """Return all stored readings in the lookback period."""
    return _dashboard(spark, data_dir, lookback).raw()


def dashboard_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's online status, latest values and alerts."""
    return _dashboard(spark, data_dir).realtime()


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 readings per device, with local timestamps."""
    return _dashboard(spark, data_dir).latest_readings()


def latest_value_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest value and its delta from the previous value."""
    return _dashboard(spark, data_dir).latest_changes()


def dashboard_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored windows, raw samples and removed outliers per device and preprocessing configuration."""
    return _dashboard(spark, data_dir).processed()


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 windows per device and preprocessing configuration."""
    return _dashboard(spark, data_dir).latest_windows()


def raw_vs_processed_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that deviate substantially from the nearest processed window."""
    return _dashboard(spark, data_dir).markers()


def dashboard_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's end-to-end latency summary and latest clock skew."""
    return _dashboard(spark, data_dir).latency()


def latency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round-trip, network, validation, write and end-to-end latency per device."""
    return _dashboard(spark, data_dir).latency_components()


def latency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide end-to-end latency by minute."""
    return _dashboard(spark, data_dir).latency_timeline()


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all end-to-end latency samples in time order for the line chart."""
    return _dashboard(spark, data_dir).latency_series()


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of end-to-end latency, clipping the long tail to the last bin."""
    return _dashboard(spark, data_dir).latency_histogram()


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fleet-wide latency per component with exact percentiles, and write the report files."""
    return reports.latency_report(Recording(spark, data_dir), new_export_path(spark))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per day and overall."""
    return latency.approximate_percentiles(
        Recording(spark, data_dir).read(LATENCY_METRICS)
    )


def dashboard_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's loss rate and counts of stored readings, lost packets, duplicates and rejections."""
    return _dashboard(spark, data_dir).quality()


def quality_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues and the resulting lost packets per device and issue type."""
    return _dashboard(spark, data_dir).quality_by_kind()


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine quality events and rejections into one chronological feed."""
    return _dashboard(spark, data_dir).event_feed()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide event types by frequency, along with the stored reading count and packet loss."""
    return reports.quality_report(Recording(spark, data_dir))


def fleet_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics per device and hour."""
    raw_readings, *events_and_metrics = map(Recording(spark, data_dir).read, RAW_TABLES)
    return quality.hourly_health(deduplicate_writes(raw_readings), *events_and_metrics)


def loss_by_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packet loss by the device's last reported signal strength."""
    recording = Recording(spark, data_dir)
    return quality.loss_by_signal(
        deduplicate_writes(recording.read(READINGS)), recording.read(QUALITY_EVENTS)
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's online sessions and the outages between them."""
    return history.sessionise(Recording(spark, data_dir).read(READINGS))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, peak value and resolution time of each alert episode."""
    return history.find_alert_episodes(Recording(spark, data_dir).cleaned())


def status_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's availability and disconnect count from its status messages."""
    return history.compute_availability(Recording(spark, data_dir).read(QUALITY_EVENTS))


def dashboard_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count, field value count, retention period and size on disk per table."""
    return _dashboard(spark, data_dir).storage()


def storage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of readings and field values stored per device over the retention period."""
    return _dashboard(spark, data_dir).storage_forecast()
