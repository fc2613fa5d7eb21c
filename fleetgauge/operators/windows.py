"""Views of the processed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import TOLERANCE
from fleetgauge.functions.temporal import to_local_time
from fleetgauge.operators.ranking import latest_n_per_group
from fleetgauge.operators.readings import DISPLAY_ZONE
from fleetgauge.operators.reshaping import nullify_non_finite_sensors, unpivot_sensors
from fleetgauge.schemas import WINDOW_SERIES_KEYS
from fleetgauge.sensors import SENSORS

_MICROS_PER_SECOND = 1_000_000
_JOIN_BIN_MICROS = 60 * _MICROS_PER_SECOND


def filter_by_setting(
    windows: DataFrame, rule: str = "30s", method: str = "iqr"
) -> DataFrame:
    """Filter to one window rule and outlier method. Runs with different settings share the table but must not mix."""
    return windows.filter(
        (F.col("window_rule") == rule) & (F.col("outlier_method") == method)
    )


def window_totals(windows: DataFrame) -> DataFrame:
    """Return window, raw sample and removed outlier counts, plus the time range, per device and setting."""
    return windows.groupBy(*WINDOW_SERIES_KEYS).agg(
        *exprs(
            "count(*) AS windows",
            "sum(n_samples) AS n_samples",
            "sum(n_outliers) AS n_outliers",
            "min(window_start) AS first_window",
            "max(window_start) AS last_window",
        )
    )


def get_latest_windows(windows: DataFrame, count: int = 50) -> DataFrame:
    return latest_n_per_group(windows, WINDOW_SERIES_KEYS, ["window_start"], count)


def feature_series(
    windows: DataFrame, sensors: Sequence[str] = SENSORS, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Unpivot to one row per window and non-null sensor, with its stored rolling mean, delta and min-max value."""
    features = ("rollmean", "delta", "minmax")
    local_time = f"{to_local_time('window_start', zone)} AS local_time"
    unpivoted_df = unpivot_sensors(
        windows, ["device_id", "window_start"], features, sensors
    )
    return unpivoted_df.selectExpr(
        "device_id", "sensor", "window_start", local_time, "sensor_value", *features
    )


def find_window_deviations(
    readings: DataFrame, windows: DataFrame, tolerance_seconds: int = 300
) -> DataFrame:
    """Return raw values more than three standard deviations plus one unit from the nearest window's value.

    ``windows`` must come from a single setting. Each window matches the timestamps closer to its start than to its
    neighbours', up to the tolerance, with ties going to the later window. These ranges are binned by minute, which
    turns the nearest match into an equi-join on device and minute and avoids sorting the readings.
    """
    device_window = "(PARTITION BY device_id ORDER BY window_start)"
    tolerance_micros = tolerance_seconds * _MICROS_PER_SECOND
    ranges_df = (
        nullify_non_finite_sensors(windows)
        .selectExpr("*", "unix_micros(window_start) AS _at")
        .selectExpr(
            "device_id",
            "window_start",
            f"_at - least({tolerance_micros}, (_at - lag(_at) OVER {device_window}) div 2) AS _first",
            f"_at + least({tolerance_micros}, (lead(_at) OVER {device_window} - _at - 1) div 2) AS _last",
            *(f"{sensor} AS {sensor}_processed_value" for sensor in SENSORS),
            *(
                f"stddev_samp({sensor}) OVER (PARTITION BY device_id) AS _{sensor}_std"
                for sensor in SENSORS
            ),
        )
    )
    binned_ranges_df = ranges_df.selectExpr(
        "*",
        *(
            f"if(_{sensor}_std >= {TOLERANCE}, _{sensor}_std, 1D) AS {sensor}_spread"
            for sensor in SENSORS
        ),
        f"explode(sequence(_first div {_JOIN_BIN_MICROS}, _last div {_JOIN_BIN_MICROS})) AS _cell",
    )
    matched_df = (
        nullify_non_finite_sensors(readings)
        .selectExpr("*", f"unix_micros(event_time) div {_JOIN_BIN_MICROS} AS _cell")
        .join(binned_ranges_df, ["device_id", "_cell"])
        .filter(
            "unix_micros(event_time) >= _first AND unix_micros(event_time) <= _last"
        )
    )
    return (
        unpivot_sensors(
            matched_df,
            ["write_id", "device_id", "event_time", "window_start"],
            ["processed_value", "spread"],
        )
        .filter(f"abs(sensor_value - processed_value) > 3 * spread + 1 + {TOLERANCE}")
        .selectExpr(
            "write_id",
            "sensor",
            "device_id",
            "event_time",
            "sensor_value AS raw_value",
            "window_start",
            "processed_value",
            "spread",
        )
    )
