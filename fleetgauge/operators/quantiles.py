"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.operators.large_groups import transform_by_group_size
from fleetgauge.runtime import checkpoint

# A bucket's width is 0.006 % of its value, so a group with values up to a million has at most 230,000 buckets.
_BUCKETS_PER_E_FOLD = 16384


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[str] = (),
    frequency: str = "1L",
) -> DataFrame:
    """Return one row per group with its count ``n``, a column per entry of ``quantiles`` and any ``extra_aggs``.

    ``value_col`` must be finite and not null. Quantile q is interpolated linearly at position ``q * (n - 1)``. Spark's
    ``percentile`` holds a group's values in memory, so it is only used for groups with a small row count. Each row
    is weighted by the ``frequency`` expression.
    """
    summary_aggs = exprs(f"sum({frequency}) AS n", *extra_aggs)

    def aggregate_small_groups(small_groups_df: DataFrame) -> DataFrame:
        levels_sql = ", ".join(f"{level}D" for level in quantiles.values())
        percentile_expr = (
            f"percentile({value_col}, array({levels_sql}), {frequency}) AS _found"
        )
        aggregated_df = small_groups_df.groupBy(*keys).agg(
            *summary_aggs, *exprs(percentile_expr)
        )
        return aggregated_df.selectExpr(
            "* EXCEPT (_found)",
            *(f"_found[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )

    def aggregate_large_groups(large_groups_df: DataFrame) -> DataFrame:
        value_counts_df = large_groups_df.groupBy(*keys, value_col).agg(
            *exprs(f"sum({frequency}) AS _copies")
        )
        return (
            large_groups_df.groupBy(*keys)
            .agg(*summary_aggs)
            .join(
                _quantiles_by_histogram(value_counts_df, keys, value_col, quantiles),
                list(keys),
            )
        )

    return transform_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups
    )


def _quantiles_by_histogram(
    value_counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Locate the target ranks in an order-preserving histogram, then sort only the buckets that contain them."""
    partition_by = ", ".join(keys)
    positions = {name: f"({level}D * (_n - 1))" for name, level in quantiles.items()}
    bucketed_df = checkpoint(
        value_counts_df.selectExpr(
            "*",
            f"bigint(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_E_FOLD}) AS _bucket",
        )
    )
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(*exprs("sum(_copies) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {partition_by} ORDER BY _bucket) - _size AS _before",
            f"sum(_size) OVER (PARTITION BY {partition_by}) AS _n",
        )
        .filter(
            " OR ".join(
                f"(_before <= ceil({pos}) AND floor({pos}) < _before + _size)"
                for pos in positions.values()
            )
        )
    )
    ranked_df = bucketed_df.join(target_buckets_df, [*keys, "_bucket"]).selectExpr(
        "*",
        f"_before + sum(_copies) OVER (PARTITION BY {partition_by}, _bucket ORDER BY {value_col}) AS _up_to_here",
    )

    def interpolate_at(pos: str) -> str:
        lower, upper = (
            f"min(if(_up_to_here > {round_fn}({pos}), {value_col}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({pos} - floor({pos}))"

    quantile_exprs = (
        f"{interpolate_at(pos)} AS {name}" for name, pos in positions.items()
    )
    return ranked_df.groupBy(*keys, "_n").agg(*exprs(*quantile_exprs)).drop("_n")
