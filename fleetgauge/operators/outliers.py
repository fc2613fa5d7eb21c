"""Outlier detection for cleaned readings.

Two methods are supported. Each computes bounds from a device's full history or from a centred rolling window:

==========  ==========================  ============================================================
method      full history                rolling window
==========  ==========================  ============================================================
``iqr``     quartiles -/+ 1.5 IQR       the same, per window
``zscore``  mean -/+ 3 stddev           Hampel filter: median -/+ 3 scaled MAD
==========  ==========================  ============================================================

Rolling bounds adapt to a sustained level shift, which full-history bounds would flag.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs, evaluate_once
from fleetgauge.functions.numeric import (
    snap_to_zero,
    literal,
    is_outside_bounds,
    sorted_quartile,
)
from fleetgauge.operators.cleaning import clean_readings
from fleetgauge.operators.large_groups import transform_by_group_size
from fleetgauge.operators.quantiles import exact_quantiles
from fleetgauge.operators.reshaping import (
    map_sensors,
    expand_per_sensor,
    pivot_sensors,
    unpivot_sensors,
    add_per_sensor_columns,
)
from fleetgauge.operators.slices import (
    join_per_series,
    apply_window_across_slices,
    with_slice,
)
from fleetgauge.runtime import checkpoint
from fleetgauge.sensors import SENSORS, SPREAD_FLOOR

METHODS = ("iqr", "zscore")
MIN_DEVICE_VALUES = 4

_MIN_FRAME_VALUES = 3
_MAX_WINDOW = 501
# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
_DEVICE_KEYS = ["device_id"]


@dataclass(frozen=True)
class OutlierRule:
    """Outlier detection settings.

    ``window`` is the rolling window size in readings; below 3, bounds are computed from the full history.
    Only the listed ``sensors`` get bounds. ``spread_floors`` overrides the minimum spread per sensor.
    """

    method: str = "iqr"
    window: int = 0
    iqr_factor: float = 1.5
    sigmas: float = 3.0
    sensors: Sequence[str] = field(default=SENSORS, hash=False)
    spread_floors: Mapping[str, float] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"outlier method must be one of {METHODS}, not {self.method!r}"
            )
        if not 0 <= self.window <= _MAX_WINDOW:
            raise ValueError(
                f"outlier window must be between 0 and {_MAX_WINDOW} readings, not {self.window}"
            )
        if unknown := {*self.sensors, *self.spread_floors} - set(SENSORS):
            raise ValueError(f"sensors must be among {SENSORS}, not {sorted(unknown)}")
        if not all(floor >= 0 for floor in self.spread_floors.values()):
            raise ValueError("a spread floor cannot be negative")

    @property
    def rolling(self) -> bool:
        return self.window >= _MIN_FRAME_VALUES

    @property
    def reach(self) -> int:
        """Number of readings on each side that can affect a rolling outlier flag. Hampel chains two windows."""
        return self.window // 2 * (1 if self.method == "iqr" else 2)

    def fences(self, low: str, high: str, spread: str, floor: str) -> tuple[str, str]:
        """Return SQL expressions for the lower and upper bounds around the central range ``low`` to ``high``."""
        factor = self.iqr_factor if self.method == "iqr" else self.sigmas
        margin = f"{factor}D * if({spread} < {floor}, {floor}, {spread})"
        return f"{low} - {margin}", f"{high} + {margin}"


NAMED_RULES = {
    "global_iqr": OutlierRule("iqr"),
    "global_zscore": OutlierRule("zscore"),
    "rolling_iqr": OutlierRule("iqr", window=15),
    "hampel": OutlierRule("zscore", window=15),
}


Flagger = Callable[[DataFrame, OutlierRule], DataFrame]


def clean_and_flag(readings: DataFrame, rule: OutlierRule) -> DataFrame:
    """Clean the readings and add ``<sensor>_lo``, ``<sensor>_hi`` and ``<sensor>_is_outlier``.

    Bounds require at least four values per device and sensor, and three in the rolling window.
    Values without bounds are never flagged.
    """
    return _clean_and_apply(
        readings, lambda cleaned, flag_outliers: flag_outliers(cleaned, rule)
    )


def nullify_outliers(flagged: DataFrame) -> DataFrame:
    """Set flagged values to null so that downstream stages treat them as missing."""
    return map_sensors(flagged, "if({s}_is_outlier, NULL, {s})")


def unpivot_outlier_flags(flagged: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null sensor value, with its bounds and outlier flag."""
    return unpivot_sensors(
        flagged, ["device_id", "event_time"], ["lo", "hi", "is_outlier"]
    )


def compare_outlier_methods(readings: DataFrame) -> DataFrame:
    """Count values and devices per sensor for each combination of outlier flags from the four ``NAMED_RULES``."""

    def with_all_flags(cleaned: DataFrame, flag_outliers: Flagger) -> DataFrame:
        rows = cleaned.select("device_id", "event_time", *SENSORS)
        for name, rule in NAMED_RULES.items():
            flag_exprs = (
                f"{sensor}_is_outlier AS {sensor}_{name}" for sensor in SENSORS
            )
            rows = flag_outliers(rows, rule).selectExpr(*rows.columns, *flag_exprs)
        return rows

    values = unpivot_sensors(
        _clean_and_apply(readings, with_all_flags), _DEVICE_KEYS, list(NAMED_RULES)
    )
    return values.groupBy("sensor", *NAMED_RULES).agg(
        *exprs("count(*) AS n_values", "count(DISTINCT device_id) AS devices")
    )


def approximate_iqr_fences(cleaned: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate full-history IQR bounds from a bounded-size sketch, with an exact count of the values outside them."""
    sliced = with_slice(cleaned)
    sketch = f"percentile_approx({{s}}, array(0.25D, 0.75D), {round(1 / rank_error)})"
    estimates = expand_per_sensor(
        "count({s}) AS {s}_count", sketch + "[0] AS {s}_q1", sketch + "[1] AS {s}_q3"
    )
    # Sketch results depend on merge order, so this relies on ``join_per_series`` evaluating the sketch only once.
    quartiles = sliced.groupBy(*_DEVICE_KEYS).agg(*exprs(*estimates))
    flagged = _with_outlier_flags(
        join_per_series(sliced, quartiles, _DEVICE_KEYS),
        NAMED_RULES["global_iqr"],
        quartiles.columns,
    )
    stat_exprs = ", ".join(
        f"max({{s}}_{name}) AS {name}" for name in ("q1", "q3", "lo", "hi")
    )
    summary_expr = f"struct('{{s}}' AS sensor, max({{s}}_count) AS n, {stat_exprs}, count_if({{s}}_is_outlier) AS n_outliers)"
    device_stats = flagged.groupBy(*_DEVICE_KEYS).agg(
        *exprs(f"array({', '.join(expand_per_sensor(summary_expr))}) AS sensors")
    )
    return device_stats.selectExpr(*_DEVICE_KEYS, "inline(sensors)").filter(
        f"n >= {MIN_DEVICE_VALUES}"
    )


def _clean_and_apply(
    readings: DataFrame, transform: Callable[[DataFrame, Flagger], DataFrame]
) -> DataFrame:
    """Clean the readings and pass them to ``transform`` with a flagging function suited to each device's row count.

    Ordinary devices are shuffled once, and that partitioning is reused for cleaning, flagging and later per-device
    steps. High-volume devices are deduplicated before any shuffle and then processed in time slices.
    """
    return transform_by_group_size(
        readings,
        _DEVICE_KEYS,
        ordinary=lambda rows: transform(
            clean_readings(rows.repartition(*_DEVICE_KEYS)), _flag_whole_devices
        ),
        large=lambda rows: transform(clean_readings(rows), _flag_in_slices),
    )


def _flag_whole_devices(cleaned: DataFrame, rule: OutlierRule) -> DataFrame:
    window_spec = "PARTITION BY device_id ORDER BY event_time"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    with_counts = add_per_sensor_columns(
        cleaned, f"count({{s}}) {unbounded_window} AS {{s}}_count"
    )
    if rule.rolling:
        with_stats = _with_rolling_stats(rule, with_counts, window_spec)
    elif rule.method == "iqr":
        quartiles = add_per_sensor_columns(
            with_counts,
            f"percentile({{s}}, array(0.25D, 0.75D)) {unbounded_window} AS {{s}}_quartiles",
        )
        with_stats = add_per_sensor_columns(
            quartiles, "{s}_quartiles[0] AS {s}_q1", "{s}_quartiles[1] AS {s}_q3"
        )
    else:
        with_stats = add_per_sensor_columns(
            with_counts,
            f"avg({{s}}) {unbounded_window} AS {{s}}_centre",
            f"stddev_pop({{s}}) {unbounded_window} AS {{s}}_spread",
        )
    return _with_outlier_flags(with_stats, rule, cleaned.columns)


def _flag_in_slices(cleaned: DataFrame, rule: OutlierRule) -> DataFrame:
    sliced = checkpoint(with_slice(cleaned))
    stat_exprs = expand_per_sensor(
        "count({s}) AS {s}_count",
        "avg({s}) AS {s}_centre",
        "stddev_pop({s}) AS {s}_spread",
    )
    device_stats = sliced.groupBy(*_DEVICE_KEYS).agg(*exprs(*stat_exprs))
    if rule.rolling:
        with_counts = join_per_series(
            sliced,
            device_stats.select(*_DEVICE_KEYS, *expand_per_sensor("{s}_count")),
            _DEVICE_KEYS,
        )
        with_stats = apply_window_across_slices(
            with_counts,
            _DEVICE_KEYS,
            "event_time",
            rule.reach,
            partial(_with_rolling_stats, rule),
        )
    else:
        with_stats = join_per_series(
            sliced,
            _compute_device_quartiles(sliced) if rule.method == "iqr" else device_stats,
            _DEVICE_KEYS,
        )
    return _with_outlier_flags(with_stats, rule, cleaned.columns)


def _compute_device_quartiles(cleaned: DataFrame) -> DataFrame:
    values = unpivot_sensors(cleaned, _DEVICE_KEYS)
    quartiles = exact_quantiles(
        values, [*_DEVICE_KEYS, "sensor"], "sensor_value", {"q1": 0.25, "q3": 0.75}
    )
    return pivot_sensors(
        quartiles.withColumnRenamed("n", "count"), _DEVICE_KEYS, ["count", "q1", "q3"]
    )


def _with_rolling_stats(rule: OutlierRule, rows: DataFrame, window: str) -> DataFrame:
    frame = f"OVER ({window} ROWS BETWEEN {rule.window // 2} PRECEDING AND {(rule.window - 1) // 2} FOLLOWING)"

    def quartile_expr(values: str, quartile: int) -> str:
        return f"if(size({values}) >= {_MIN_FRAME_VALUES}, {sorted_quartile(values, quartile)}, NULL)"

    rows = add_per_sensor_columns(
        rows, f"sort_array(collect_list({{s}}) {frame}) AS {{s}}_frame"
    )
    if rule.method == "iqr":
        return add_per_sensor_columns(
            rows,
            quartile_expr("{s}_frame", 1) + " AS {s}_q1",
            quartile_expr("{s}_frame", 3) + " AS {s}_q3",
        )
    rows = add_per_sensor_columns(
        rows, quartile_expr("{s}_frame", 2) + " AS {s}_centre"
    )
    rows = add_per_sensor_columns(
        rows,
        f"sort_array(collect_list(abs({{s}} - {{s}}_centre)) {frame}) AS {{s}}_distances",
    )
    return add_per_sensor_columns(
        rows, f"{_MAD_TO_SIGMA}D * {quartile_expr('{s}_distances', 2)} AS {{s}}_spread"
    )


def _with_outlier_flags(
    with_stats: DataFrame, rule: OutlierRule, keep_cols: Sequence[str]
) -> DataFrame:
    """Add bounds and outlier flags from each sensor's ``_count`` and ``_q1``/``_q3`` or ``_centre``/``_spread``."""
    if rule.method == "iqr":
        low, high = rule.fences("{s}_q1", "{s}_q3", "{s}_q3 - {s}_q1", "{s}_floor")
    else:
        low, high = rule.fences("{s}_centre", "{s}_centre", "{s}_spread", "{s}_floor")
    floors = SPREAD_FLOOR | dict(rule.spread_floors)
    with_floors = with_stats.selectExpr(
        "*",
        *(f"{literal(floor)} AS {sensor}_floor" for sensor, floor in floors.items()),
    )
    is_eligible = f"{{s}}_count >= {MIN_DEVICE_VALUES} AND find_in_set('{{s}}', '{','.join(rule.sensors)}') > 0"
    bound_exprs = expand_per_sensor(
        f"if({is_eligible}, {low}, NULL) AS {{s}}_lo",
        f"if({is_eligible}, {high}, NULL) AS {{s}}_hi",
    )
    return with_floors.selectExpr("*", evaluate_once(*bound_exprs)).selectExpr(
        *keep_cols,
        *expand_per_sensor(
            snap_to_zero("{s}_lo") + " AS {s}_lo",
            snap_to_zero("{s}_hi") + " AS {s}_hi",
            is_outside_bounds("{s}", "{s}_lo", "{s}_hi") + " AS {s}_is_outlier",
        ),
    )
