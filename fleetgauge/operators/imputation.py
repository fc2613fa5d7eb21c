"""Impute short gaps in a device's resampled windows without fabricating data for long outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import evaluate_once
from fleetgauge.functions.numeric import snap_to_zero
from fleetgauge.functions.temporal import window_index
from fleetgauge.operators.resampling import add_empty_windows
from fleetgauge.operators.reshaping import expand_per_sensor, add_per_sensor_columns
from fleetgauge.periods import rule_seconds
from fleetgauge.sensors import SENSORS

_DEVICE_TIME_WINDOW = "(PARTITION BY device_id ORDER BY window_start)"


def check_fill_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"fill limit must be at least 1 window, not {limit}")


def fill_gaps(
    windows: DataFrame, rule: str, limit: int, counts: Sequence[str] = ("n_samples",)
) -> DataFrame:
    """Fill missing values and add ``<sensor>_imputed`` and ``complete``. The input may omit empty windows.

    The first ``limit`` windows of a gap are linearly interpolated towards the next value, and one more is
    forward-filled. The window just before a value is backfilled if still empty, and the one just after a device's
    last value is forward-filled. A window is ``complete`` if it has a value for every sensor its device ever reported.
    """
    check_fill_limit(limit)
    grid = add_empty_windows(windows, ["device_id"], rule, counts, fringe=limit + 1)
    indexed = grid.selectExpr(
        "*", f"{window_index('window_start', rule_seconds(rule))} AS _index"
    )
    observation_expr = (
        "if({s} IS NULL, NULL, struct(double(_index) AS at, {s} AS value))"
    )
    with_neighbours = add_per_sensor_columns(
        indexed,
        f"lag({observation_expr}) IGNORE NULLS OVER {_DEVICE_TIME_WINDOW} AS {{s}}_before",
        f"lead({observation_expr}) IGNORE NULLS OVER {_DEVICE_TIME_WINDOW} AS {{s}}_after",
    )
    filled = add_per_sensor_columns(
        with_neighbours, _fill_expr("{s}", limit) + " AS {s}_filled"
    )
    completeness_checks = [
        f"coalesce({', '.join(expand_per_sensor('{s}_filled'))}) IS NOT NULL",
        *expand_per_sensor(
            "({s}_filled IS NOT NULL OR {s}_before IS NULL AND {s}_after IS NULL)"
        ),
    ]
    return filled.selectExpr(
        *(
            f"{name}_filled AS {name}" if name in SENSORS else name
            for name in windows.columns
        ),
        *expand_per_sensor("{s} IS NULL AND {s}_filled IS NOT NULL AS {s}_imputed"),
        evaluate_once(f"{' AND '.join(completeness_checks)} AS complete"),
    )


def impute(windows: DataFrame, rule: str = "30s", limit: int = 3) -> DataFrame:
    """Fill gaps and drop windows that remain incomplete."""
    return fill_gaps(windows, rule, limit).filter("complete").drop("complete")


def _fill_expr(sensor: str, limit: int) -> str:
    before = f"{sensor}_before"
    after = f"{sensor}_after"
    gap_offset = f"(_index - {before}.at)"
    delta = f"({after}.value - {before}.value) * least({gap_offset}, {limit}) / ({after}.at - {before}.at)"
    return f"""CASE
        WHEN {sensor} IS NOT NULL THEN {sensor}
        WHEN {after} IS NULL THEN if({gap_offset} = 1, {before}.value, NULL)
        WHEN {gap_offset} <= {limit + 1} THEN {snap_to_zero(f"{before}.value + {delta}")}
        WHEN {after}.at - _index = 1 THEN {after}.value
    END"""
