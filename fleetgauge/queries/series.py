"""Queries on stored data in long format, with one row per point and field."""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import series
from fleetgauge.operators.readings import deduplicate_writes
from fleetgauge.periods import ALL_TIME
from fleetgauge.queries.recording import Recording
from fleetgauge.schemas import FIELD_VALUES, RAW_TABLES, READINGS


def device_hour_lookup(
    spark: SparkSession, data_dir: str, device: str = "rig-01"
) -> DataFrame:
    """Return the deduplicated field values from a device's most recent hour of data."""
    recording = Recording(spark, data_dir)
    return recording.read(
        FIELD_VALUES, recording.last("1h", FIELD_VALUES, device), device
    ).distinct()


def pivot_points(
    spark: SparkSession,
    data_dir: str,
    measurement: str | None = None,
    device: str | None = None,
    lookback: str | None = None,
) -> DataFrame:
    """Pivot field values to one row per point, optionally filtered by measurement, device and lookback period."""
    recording = Recording(spark, data_dir)
    values = recording.read(
        FIELD_VALUES,
        recording.last(lookback, FIELD_VALUES) if lookback else ALL_TIME,
        device,
    )
    return series.pivot_to_points(
        values
        if measurement is None
        else values.filter(F.col("measurement") == measurement)
    )


def store_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four raw tables to long format so that this module's queries can run on any store."""
    recording = Recording(spark, data_dir)
    tables = (
        (
            (
                deduplicate_writes(recording.read(spec))
                if spec == READINGS
                else recording.read(spec)
            ),
            spec,
        )
        for spec in RAW_TABLES
    )
    return reduce(DataFrame.union, starmap(series.to_field_values, tables))


def series_mean_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to 10-second means labeled by window end time, including empty windows."""
    return series.downsample(Recording(spark, data_dir).read(FIELD_VALUES))


def series_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series."""
    return series.last_values(Recording(spark, data_dir).read(FIELD_VALUES))


def field_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of values, points and series per measurement."""
    return series.value_counts(Recording(spark, data_dir).read(FIELD_VALUES))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of devices, series and points per day and overall."""
    return series.approximate_cardinality(Recording(spark, data_dir).read(FIELD_VALUES))
