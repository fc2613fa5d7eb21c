"""Min-max and standard scaling, per series and sensor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import TOLERANCE, snap_to_zero
from fleetgauge.operators.reshaping import (
    expand_per_sensor,
    pivot_sensors,
    unpivot_sensors,
    add_per_sensor_columns,
)
from fleetgauge.operators.slices import join_per_series, with_slice

# Maps each scaler parameter to the aggregate function that fits it.
SCALER_AGGS = {"min": "min", "max": "max", "mean": "avg", "std": "stddev_pop"}


def normalize(windows_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``<sensor>_minmax`` and ``<sensor>_z``, fitting scalers per series. A constant series scales to 0.

    Sensor values must be finite or null.
    """
    frame = (
        "ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    over_clause = f"OVER (PARTITION BY {', '.join(series_keys)} {frame})"
    fitted_df = add_per_sensor_columns(
        windows_df,
        *(
            f"{agg}({{s}}) {over_clause} AS {{s}}_{name}"
            for name, agg in SCALER_AGGS.items()
        ),
    )
    return fitted_df.selectExpr(
        *windows_df.columns, *_scaled_columns(shift_constants=False)
    )


def fit_scalers(windows_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute the min, max, mean and population standard deviation per series and sensor."""
    param_aggs = (f"{agg}(sensor_value) AS {name}" for name, agg in SCALER_AGGS.items())
    return (
        unpivot_sensors(windows_df, series_keys)
        .groupBy(*series_keys, "sensor")
        .agg(*exprs(*param_aggs))
    )


def apply_scalers(cleaned_df: DataFrame, scalers_df: DataFrame) -> DataFrame:
    """Scale readings with pre-fitted per-device scalers. Scaled values are not clipped, and are null without a scaler."""
    joined_df = join_per_series(
        with_slice(cleaned_df),
        pivot_sensors(scalers_df, ["device_id"], list(SCALER_AGGS)),
        ["device_id"],
    )
    return joined_df.selectExpr(
        *cleaned_df.columns, *_scaled_columns(shift_constants=True)
    )


def _scaled_columns(shift_constants: bool) -> list[str]:
    """Build the min-max and z-score expressions for each sensor.

    A scaler fitted on a constant series would divide by zero. With ``shift_constants`` (for new data) it only
    subtracts the offset; otherwise (for the data it was fitted on) non-null values become exactly 0.
    """

    def build_scaled_expr(offset: str, scale: str) -> str:
        zero_range_expr = (
            f"{{s}} - {offset}" if shift_constants else "if({s} IS NULL, NULL, 0D)"
        )
        return snap_to_zero(
            f"if({{s}}_max - {{s}}_min < {TOLERANCE}, {zero_range_expr}, ({{s}} - {offset}) / ({scale}))"
        )

    return expand_per_sensor(
        build_scaled_expr("{s}_min", "{s}_max - {s}_min") + " AS {s}_minmax",
        build_scaled_expr("{s}_mean", "{s}_std") + " AS {s}_z",
    )
