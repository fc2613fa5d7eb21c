"""Resampling of readings into epoch-aligned tumbling windows.

Resampling is also the pre-aggregation that removes skew from high-volume devices: afterwards a series has at most
one row per window (20,160 for a week of 30-second windows) regardless of its message rate. Later stages can
therefore partition by series.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import snap_to_zero
from fleetgauge.functions.temporal import (
    window_index,
    window_start,
    window_start_from_index,
)
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import shuffle_partitions
from fleetgauge.sensors import SENSORS

STANDARD_RULES = ("10s", "30s", "1min", "5min")

# Windows for a long gap are generated in chunks of this size, which are repartitioned across all tasks.
_WINDOWS_PER_CHUNK = 10_000


def window_means(
    cleaned_df: DataFrame, rule: str, also: Sequence[str] = ()
) -> DataFrame:
    """Compute sensor means, ``n_samples`` and the extra aggregates in ``also`` for each window that has readings."""
    start_expr = f"{window_start('event_time', rule_seconds(rule))} AS window_start"
    mean_aggs = (f"{snap_to_zero(f'avg({sensor})')} AS {sensor}" for sensor in SENSORS)
    return cleaned_df.groupBy("device_id", *exprs(start_expr)).agg(
        *exprs(*mean_aggs, "count(*) AS n_samples", *also)
    )


def add_empty_windows(
    windows_df: DataFrame,
    keys: Sequence[str],
    rule: str,
    count_cols: Sequence[str],
    fringe: int | None = None,
) -> DataFrame:
    """Add the missing windows between each series' first and last, with 0 in ``count_cols`` and null elsewhere.

    If ``fringe`` is set, only the first ``fringe`` windows and the last window of each gap are added. Imputation
    cannot fill any others, so a week-long outage adds only a few rows.
    """
    window_seconds = rule_seconds(rule)
    next_index_expr = (
        f"lead(_own) OVER (PARTITION BY {', '.join(keys)} ORDER BY window_start)"
    )
    ranges_df = windows_df.selectExpr(
        "*", f"{window_index('window_start', window_seconds)} AS _own"
    ).selectExpr("*", f"coalesce({next_index_expr} - 1, _own) AS _last")
    if fringe is None:
        chunks_df = ranges_df.selectExpr(
            "*", f"explode(sequence(_own, _last, {_WINDOWS_PER_CHUNK})) AS _run"
        )
        repartitioned_df = chunks_df.repartition(
            shuffle_partitions(windows_df.sparkSession), *keys, "_run"
        )
        grid_df = repartitioned_df.selectExpr(
            "*",
            f"explode(sequence(_run, least(_run + {_WINDOWS_PER_CHUNK - 1}, _last))) AS _index",
        )
    else:
        leading_indices_expr = f"sequence(_own, least(_own + {fringe:d}, _last))"
        grid_df = ranges_df.selectExpr(
            "*", f"explode(array_union({leading_indices_expr}, array(_last))) AS _index"
        )

    def build_column_expr(name: str) -> str:
        if name in keys:
            return name
        if name == "window_start":
            return (
                f"{window_start_from_index('_index', window_seconds)} AS window_start"
            )
        return f"if(_index = _own, {name}, {'0' if name in count_cols else 'NULL'}) AS {name}"

    return grid_df.selectExpr(*map(build_column_expr, windows_df.columns))


def resample(cleaned_df: DataFrame, rule: str = "30s") -> DataFrame:
    """Return sensor means for every window from a device's first reading to its last, including empty windows."""
    return add_empty_windows(
        window_means(cleaned_df, rule), ["device_id"], rule, ["n_samples"]
    )


def roll_up(cleaned_df: DataFrame, rules: Sequence[str] = STANDARD_RULES) -> DataFrame:
    """Compute window means for several rules. Readings are pre-aggregated once, at the GCD of the window lengths."""
    seconds_by_rule = {rule: rule_seconds(rule) for rule in rules}
    grain_expr = (
        f"{window_start('event_time', math.gcd(*seconds_by_rule.values()))} AS _grain"
    )
    partial_aggs_df = cleaned_df.groupBy("device_id", *exprs(grain_expr)).agg(
        *exprs(
            *(
                f"{agg}({sensor}) AS {sensor}_{agg}"
                for sensor in SENSORS
                for agg in ("sum", "count")
            ),
            "count(*) AS n_samples",
        )
    )
    window_structs = ", ".join(
        f"struct('{rule}' AS window_rule, {window_start('_grain', seconds)} AS window_start)"
        for rule, seconds in seconds_by_rule.items()
    )
    mean_aggs = (
        f"{snap_to_zero(f'try_divide(sum({name}_sum), sum({name}_count))')} AS {name}"
        for name in SENSORS
    )
    return (
        partial_aggs_df.selectExpr("*", f"inline(array({window_structs}))")
        .groupBy("device_id", "window_rule", "window_start")
        .agg(*exprs(*mean_aggs, "sum(n_samples) AS n_samples"))
    )
