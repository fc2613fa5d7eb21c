"""Iterative sigma clipping, run to convergence so that large outliers cannot mask smaller ones."""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import TOLERANCE, snap_to_zero
from fleetgauge.operators.large_groups import transform_by_group_size
from fleetgauge.operators.outliers import MIN_DEVICE_VALUES
from fleetgauge.operators.reshaping import unpivot_sensors
from fleetgauge.runtime import broadcast_if_small, checkpoint, shuffle_partitions
from fleetgauge.sensors import SPREAD_FLOOR

_SERIES_KEYS = ["device_id", "sensor"]
_ROWS_PER_BATCH = 200_000
_RESULT_SCHEMA = "device_id string, sensor string, rounds int, n_kept bigint, n_all bigint, mean double, std double"


def clip_until_stable(cleaned: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Sigma-clip the values of each device and sensor until no outliers remain.

    Returns the number of iterations that removed values, the retained and removed counts, and the mean and standard
    deviation of the retained values. Each series is first reduced to its distinct values and their counts. Series
    that then fit in one task are clipped in memory; larger ones need one distributed aggregation per iteration.
    """
    distinct = checkpoint(
        unpivot_sensors(cleaned, ["device_id"])
        .groupBy(*_SERIES_KEYS, "sensor_value")
        .agg(*exprs("count(*) AS copies"))
    )
    clipped = transform_by_group_size(
        distinct,
        _SERIES_KEYS,
        partial(_clip_in_tasks, sigmas),
        partial(_clip_by_aggregation, sigmas),
    )
    return clipped.selectExpr(
        *_SERIES_KEYS,
        "rounds",
        "n_kept",
        "n_all - n_kept AS n_removed",
        f"{snap_to_zero('mean')} AS mean_value",
        f"{snap_to_zero('std')} AS std_value",
    )


def _clip_in_tasks(sigmas: float, distinct: DataFrame) -> DataFrame:
    """Clip series in batches of bounded size, because the Python UDF call overhead exceeds a short series' cost."""

    def clip_batch(batch: pd.DataFrame) -> pd.DataFrame:
        result = batch.drop_duplicates(_SERIES_KEYS)[_SERIES_KEYS]
        series_ids = batch.groupby(_SERIES_KEYS, sort=False).ngroup().to_numpy()
        values = batch["sensor_value"].to_numpy()
        weights = batch["copies"].to_numpy(copy=True)
        min_std = result["sensor"].map(SPREAD_FLOOR).to_numpy()
        iterations = np.zeros(len(result), np.int32)
        n_all = np.bincount(series_ids, weights)
        while True:
            n_kept = np.bincount(series_ids, weights)
            mean = np.bincount(series_ids, weights * values) / n_kept
            abs_deviation = np.abs(values - mean[series_ids])
            std = np.sqrt(np.bincount(series_ids, weights * abs_deviation**2) / n_kept)
            threshold = np.where(
                n_kept < MIN_DEVICE_VALUES,
                np.inf,
                sigmas * np.maximum(std, min_std) + TOLERANCE,
            )
            is_outlier = (weights > 0) & (abs_deviation > threshold[series_ids])
            if not is_outlier.any():
                return result.assign(
                    rounds=iterations, n_kept=n_kept, n_all=n_all, mean=mean, std=std
                )
            weights[is_outlier] = 0
            iterations[np.unique(series_ids[is_outlier])] += 1

    num_batches = max(
        distinct.count() // _ROWS_PER_BATCH,
        4 * shuffle_partitions(distinct.sparkSession),
    )
    batched = distinct.selectExpr(
        "*", f"pmod(xxhash64({', '.join(_SERIES_KEYS)}), {num_batches}) AS bundle"
    )
    return batched.groupBy("bundle").applyInPandas(clip_batch, _RESULT_SCHEMA)


def _clip_by_aggregation(sigmas: float, large: DataFrame) -> DataFrame:
    """Clip large series. Retained values always form an interval, so only its bounds carry over between iterations."""
    distinct = checkpoint(large)
    min_std_entries = ", ".join(
        f"'{sensor}', {min_std}D" for sensor, min_std in SPREAD_FLOOR.items()
    )
    threshold = (
        f"({sigmas}D * greatest(std, map({min_std_entries})[sensor]) + {TOLERANCE})"
    )
    has_outliers = f"n_kept >= {MIN_DEVICE_VALUES} AND (low < mean - {threshold} OR high > mean + {threshold})"
    initial_aggs = exprs(
        "0 AS rounds",
        "sum(copies) AS n_all",
        "min(sensor_value) AS low",
        "max(sensor_value) AS high",
    )
    intervals = checkpoint(distinct.groupBy(*_SERIES_KEYS).agg(*initial_aggs))
    converged = []
    while num_pending := intervals.count():
        stats = checkpoint(
            _describe_remaining(distinct, broadcast_if_small(intervals, num_pending))
        )
        converged.append(stats.where(f"NOT ({has_outliers})").drop("low", "high"))
        intervals = stats.where(has_outliers).selectExpr(
            *_SERIES_KEYS,
            "rounds + 1 AS rounds",
            "n_all",
            f"greatest(low, mean - {threshold}) AS low",
            f"least(high, mean + {threshold}) AS high",
        )
    return reduce(DataFrame.unionByName, converged)


def _describe_remaining(distinct: DataFrame, intervals: DataFrame) -> DataFrame:
    remaining = distinct.join(intervals, _SERIES_KEYS).where(
        "sensor_value >= low AND sensor_value <= high"
    )
    # Values with the same frequency have equal weight, so Spark's numerically stable variance applies per group.
    stats_by_frequency = remaining.groupBy(
        *_SERIES_KEYS, "rounds", "n_all", "copies"
    ).agg(
        *exprs(
            "sum(copies) AS n",
            "avg(sensor_value) AS centre",
            "var_pop(sensor_value) AS variance",
            "min(sensor_value) AS low",
            "max(sensor_value) AS high",
        )
    )
    series_window = f"(PARTITION BY {', '.join(_SERIES_KEYS)})"
    return (
        stats_by_frequency.selectExpr(
            "*",
            f"sum(n * centre) OVER {series_window} / sum(n) OVER {series_window} AS overall",
        )
        .groupBy(*_SERIES_KEYS, "rounds", "n_all")
        .agg(
            *exprs(
                "sum(n) AS n_kept",
                "max(overall) AS mean",
                "sqrt(sum(n * (variance + pow(centre - overall, 2))) / sum(n)) AS std",
                "min(low) AS low",
                "max(high) AS high",
            )
        )
    )
