"""Trend features for resampled windows.

A series has at most one row per window, so its size depends on the retention period, not the device's message rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.numeric import snap_to_zero, dew_point
from fleetgauge.sensors import SENSORS


def add_features(
    windows: DataFrame, series_keys: Sequence[str], frame_rows: int = 5
) -> DataFrame:
    """Add the dew point and each sensor's trailing mean, trailing sample standard deviation and delta.

    Window frames are row-based and ignore time gaps. Standard deviation and delta are 0 when there are too few values,
    or null if the series has no values at all for that sensor. Sensor values must be finite or null.
    """
    window_spec = f"PARTITION BY {', '.join(series_keys)} ORDER BY window_start"
    trailing_window = f"({window_spec} ROWS {frame_rows - 1:d} PRECEDING)"
    unbounded_window = (
        f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    features = {}
    for sensor in SENSORS:
        default = f"if(count({sensor}) OVER {unbounded_window} > 0, 0D, NULL)"
        features[f"{sensor}_rollmean"] = f"avg({sensor}) OVER {trailing_window}"
        features[f"{sensor}_rollstd"] = (
            f"coalesce(stddev_samp({sensor}) OVER {trailing_window}, {default})"
        )
        features[f"{sensor}_delta"] = (
            f"coalesce({sensor} - lag({sensor}) OVER ({window_spec}), {default})"
        )
    features["dew_point"] = dew_point("temperature", "humidity")
    return windows.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in features.items())
    ).selectExpr(
        *windows.columns, *(f"{snap_to_zero(name)} AS {name}" for name in features)
    )
