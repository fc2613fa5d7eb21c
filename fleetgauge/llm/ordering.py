"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.runtime import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    per: str | None = None,
) -> DataFrame:
    """Add an inclusive running total of each amount, ordered by ``order_by``, either globally or ``per`` group.

    Rows are range-partitioned, so a skewed group is spread across many tasks. Each partition is summed independently
    and then offset by the group's total in preceding partitions. Only a partition's first group can have started in
    an earlier one, so the offset table has at most one row per partition and is safe to broadcast.
    """
    group_cols = [per] if per else []
    segment_key = F.struct(F.spark_partition_id().alias("range"), *group_cols)
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn("_piece", segment_key)
    )

    preceding_window = (
        Window.partitionBy(*(F.col("_piece")[name] for name in group_cols))
        .orderBy("_piece.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_piece")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_piece",
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
            ).alias("_shift"),
            F.count("*").over(preceding_window).alias("_earlier_pieces"),
        )
        .filter("_earlier_pieces > 0")
        .drop("_earlier_pieces")
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(F.col("_shift")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_piece", "left")
        .withColumns(totals)
        .drop("_piece", "_shift")
    )
