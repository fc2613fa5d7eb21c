"""Order-dependent operations on time series that may be too large for a single task.

Each series is split into time slices, and most of the work is partitioned by series and slice. Only a few rows per
slice are shuffled to one task per series, so that task scales with the time span rather than the message rate.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.temporal import window_index
from fleetgauge.operators.large_groups import get_max_group_rows
from fleetgauge.runtime import broadcast_if_small, checkpoint, shuffle_partitions

SLICE_COLUMN = "_slice"
SLICE_SECONDS_SETTING = "spark.fleetgauge.sliceSeconds"
_DEFAULT_SLICE_SECONDS = 600


def with_slice(df: DataFrame, time: str = "event_time") -> DataFrame:
    """Add the slice index column required by the other functions in this module.

    With one row per device and millisecond, the default slice of ten minutes holds at most 600,000 rows.
    """
    slice_seconds = int(
        df.sparkSession.conf.get(SLICE_SECONDS_SETTING, str(_DEFAULT_SLICE_SECONDS))
    )
    return df.selectExpr("*", f"{window_index(time, slice_seconds)} AS {SLICE_COLUMN}")


def apply_window_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    max_offset: int,
    compute: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Evaluate window expressions spanning at most ``max_offset`` rows either way, as if over each whole series.

    ``compute(df, window)`` adds its columns using the given ``PARTITION BY ... ORDER BY ...`` clause. ``order_by``
    must start with the time column used for slicing and have no ties. Interior rows are computed within their slice.
    Boundary rows are computed per series, over only the first and last ``2 * max_offset`` rows of every slice.
    """
    series_keys = ", ".join(keys)
    slice_window = f"PARTITION BY {series_keys}, {SLICE_COLUMN} ORDER BY {order_by}"
    # An explicit partition count stops AQE from coalescing slices that compress well but are expensive to compute.
    partitioned_df = sliced_df.repartition(
        shuffle_partitions(sliced_df.sparkSession), *keys, SLICE_COLUMN
    )
    ranked_df = partitioned_df.selectExpr(
        "*",
        f"row_number() OVER ({slice_window}) AS _place",
        f"count(*) OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _size",
    ).selectExpr(*sliced_df.columns, "least(_place, _size - _place + 1) AS _depth")
    interior_df = compute(ranked_df, slice_window).filter(f"_depth > {max_offset}")
    boundary_df = compute(
        ranked_df.filter(f"_depth <= {2 * max_offset}"),
        f"PARTITION BY {series_keys} ORDER BY {order_by}",
    )
    return interior_df.unionByName(boundary_df.filter(f"_depth <= {max_offset}")).drop(
        "_depth"
    )


def join_per_series(
    sliced_df: DataFrame, per_series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup with one row per series. If it is too large to broadcast, salt by slice to handle skew."""
    lookup_df = checkpoint(per_series_df)
    if (row_count := lookup_df.count()) <= get_max_group_rows(sliced_df.sparkSession):
        return sliced_df.join(
            broadcast_if_small(lookup_df, row_count), list(keys), "left"
        )
    salted_df = (
        sliced_df.select(*keys, SLICE_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return sliced_df.join(salted_df, [*keys, SLICE_COLUMN], "left")
