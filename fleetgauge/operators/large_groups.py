"""Handle data skew by detecting groups that are too large for a single task.

Some computations are cheapest with the whole group in one partition: rolling outlier bounds, exact quantiles,
iterative clipping and per-device sequence tracking. They check group sizes first, then use a single-partition plan
for ordinary groups and an equivalent distributed plan for the few large ones.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.runtime import (
    broadcast_if_small,
    cached,
    checkpoint,
    shuffle_partitions,
)

MAX_GROUP_ROWS_SETTING = "spark.fleetgauge.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000
# Up to this many rows, a single task finishes within the startup overhead of a distributed plan.
_MIN_ROWS_TO_SPLIT = 100_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LargeGroups:
    """The keys of the large groups and the number of tasks needed to process their rows."""

    keys: DataFrame
    tasks: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows from ordinary groups and rows from large groups."""
        join_keys = self.keys.columns
        return df.join(self.keys, join_keys, "left_anti"), df.join(
            self.keys, join_keys, "left_semi"
        )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], min_rows_to_split: int = _MIN_ROWS_TO_SPLIT
) -> LargeGroups | None:
    """Eagerly count rows per group and return the large groups, or None if there are none.

    A group is large if it exceeds ``spark.fleetgauge.maxGroupRows``, or if it would cause a straggler task by exceeding
    both the average shuffle partition size and ``min_rows_to_split``, the break-even point of the distributed plan.
    """
    spark = df.sparkSession
    with cached(df.groupBy(*keys).count()) as group_sizes:
        max_size, total_rows = group_sizes.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        threshold = min(
            max(total_rows // shuffle_partitions(spark), min_rows_to_split),
            get_max_group_rows(spark),
        )
        if max_size <= threshold:
            return None
        large = checkpoint(group_sizes.filter(f"count > {threshold}"))
    group_count, large_row_count = large.selectExpr("count(*)", "sum(count)").first()
    task_count = max(
        math.ceil(large_row_count / threshold), spark.sparkContext.defaultParallelism
    )
    return LargeGroups(broadcast_if_small(large.drop("count"), group_count), task_count)


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, large: Transform
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in a single task and ``large`` to the rest."""
    large_groups = find_large_groups(df, keys)
    if large_groups is None:
        return ordinary(df)
    ordinary_rows, large_rows = large_groups.split(df)
    return ordinary(ordinary_rows).unionByName(large(large_rows))


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))
