"""Deduplicate readings and nullify physically impossible values."""

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import in_range, nan_to_null
from fleetgauge.sensors import SENSORS


def clean_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by device and event time, keeping the entire first write, and nullify out-of-range values.

    ``write_id`` may be of any orderable type. Sensor columns may be missing or contain strings. The result also
    includes ``duplicates_removed`` and a ``<sensor>_out_of_range`` flag per sensor.
    """
    sensor_exprs = {
        sensor: (
            nan_to_null(f"try_cast({sensor} AS DOUBLE)")
            if sensor in readings.columns
            else "double(NULL)"
        )
        for sensor in SENSORS
    }
    deduplicated = readings.groupBy("device_id", "event_time").agg(
        *exprs(
            "min(write_id) AS write_id",
            *(
                f"min_by({value_expr}, write_id) AS {sensor}"
                for sensor, value_expr in sensor_exprs.items()
            ),
            "count(*) - 1 AS duplicates_removed",
        )
    )
    return nullify_out_of_range_values(deduplicated)


def nullify_out_of_range_values(readings: DataFrame) -> DataFrame:
    """Set sensor values outside the measurement range to null, and flag them as ``<sensor>_out_of_range``."""
    return readings.selectExpr(
        *(
            f"if({in_range(name)}, {name}, NULL) AS {name}" if name in SENSORS else name
            for name in readings.columns
        ),
        *(
            f"coalesce(NOT {in_range(sensor)}, false) AS {sensor}_out_of_range"
            for sensor in SENSORS
        ),
    )
