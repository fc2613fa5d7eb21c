"""Estimate each device's clock drift rate since boot."""

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import snap_to_zero
from fleetgauge.runtime import broadcast_if_small, checkpoint

# An offset of more than a day means the clock was never set, so it cannot be used to estimate drift.
_MAX_OFFSET_MS = 86_400_000


def fit_clock_drift(validated: DataFrame) -> DataFrame:
    """Fit a least-squares regression of clock offset on uptime per device and return its coefficients and RMSE.

    Residuals are aggregated in a second pass, because subtracting variances loses precision when the drift is large.
    """
    is_usable = f"accepted AND uptime_s IS NOT NULL AND clock_offset_ms BETWEEN -{_MAX_OFFSET_MS} AND {_MAX_OFFSET_MS}"
    points = checkpoint(
        validated.filter(is_usable).selectExpr(
            "device_id", "double(uptime_s) AS x", "double(clock_offset_ms) AS y"
        )
    )
    agg_exprs = (
        "regr_slope(y, x) AS slope",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "min(x) < max(x) AS determined",
    )
    regressions = checkpoint(
        points.groupBy("device_id").agg(*exprs(*agg_exprs)).filter("determined")
    )
    residual = "y - mean_y - slope * (x - mean_x)"
    return (
        points.join(broadcast_if_small(regressions, regressions.count()), "device_id")
        .groupBy("device_id")
        .agg(
            *exprs(
                "count(*) AS n",
                f"{snap_to_zero('max(slope)')} AS drift_ms_per_s",
                f"{snap_to_zero('max(mean_y - slope * mean_x)')} AS offset_ms",
                f"{snap_to_zero(f'sqrt(avg(pow({residual}, 2)))')} AS rmse_ms",
            )
        )
    )
