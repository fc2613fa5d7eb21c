"""Row numbering that avoids moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetgauge.functions import exprs
from fleetgauge.runtime import checkpoint


def add_global_row_number(
    df: DataFrame, sort_cols: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number all rows from 1, ordered by ``sort_cols``.

    Rows are range-partitioned, sorted and counted per partition; only one summary row per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(*exprs("count(*)", "min(_id)")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return sorted_df.selectExpr(*df.columns, f"_id + {offset_expr} AS {output_col}")


def latest_n_per_group(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows of each group, numbered newest first as ``recency``.

    Spark applies the limit in every input partition before the shuffle, so even a skewed group shuffles few rows.
    """
    order_by = ", ".join(f"{column} DESC" for column in sort_cols)
    recency_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS recency"
    return df.selectExpr("*", recency_expr).filter(f"recency <= {n:d}")
