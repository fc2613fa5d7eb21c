"""Partition pairwise comparisons within each group into tasks of bounded size.

A group that fits in one block forms a single *tile*. For a larger group, the *core* is identified first: the members
so similar to a few *pivots* that the result for any pair of them is known without a comparison. The core and the
remaining members (the *fringe*) are split into blocks, and each block pair with at least one fringe block is a tile.
A highly similar group of any size therefore takes one pass, and only its fringe is compared with the other members.

Members are rows with ``group``, ``node`` and ``weight`` columns. The values to compare are attached last by ``fetch``,
which looks them up by ``node``, so they are shuffled only for the members that a task needs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.skew import join_lookup_table
from fleetgauge.llm.tasks import map_rows
from fleetgauge.runtime import checkpoint, empty_dataframe, shuffle_partitions

_NUM_PIVOTS = 5

Fetch = Callable[[DataFrame], DataFrame]
# Takes a group's pivot values and returns a predicate that tests a member's value for core membership.
CorePredicateFactory = Callable[[list[bytes]], Callable[[bytes], bool]]


def find_cores(
    members: DataFrame,
    block_weight: int,
    fetch: Fetch,
    value_col: str,
    core_test: CorePredicateFactory,
) -> DataFrame:
    """Return ``group`` and ``node`` for the core members of multi-block groups, using the lowest nodes as pivots."""
    block_counts = members.groupBy("group").agg(
        _block_count(F.lit(True), block_weight).alias("blocks")
    )
    large_groups = checkpoint(block_counts.filter("blocks > 1"))
    if not (num_large_groups := large_groups.count()):
        return empty_dataframe(members.sparkSession, {"group": "long", "node": "long"})
    large_group_members = join_lookup_table(
        members, large_groups, num_large_groups, "group"
    )
    ranked = large_group_members.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy("node"))
    )
    pivots = ranked.filter(F.col("rank") <= _NUM_PIVOTS).select(
        "group",
        _explode_range("blocks").alias("block"),
        F.lit(True).alias("is_pivot"),
        "node",
    )
    candidates = large_group_members.select(
        "group", _hash_bucket("blocks"), F.lit(False), "node"
    )
    blocks = _repartition_and_sort(
        fetch(pivots.union(candidates)),
        ["group", "block"],
        F.desc("is_pivot"),
        F.col("node"),
    )
    cores = map_rows(
        blocks.select(*pivots.columns, value_col),
        partial(_filter_core_members, core_test),
        "group long, node long",
    )
    return checkpoint(cores)


def tiles(
    members: DataFrame, block_weight: int, fetch: Fetch, *value_cols: str
) -> DataFrame:
    """Return one row per member and tile, for use with ``iter_tiles``. The ``in_core`` column flags core members."""
    in_core = F.col("in_core").eqNullSafe(True)
    fringe_blocks = F.col("fringe_blocks")
    block_counts = members.groupBy("group").agg(
        _block_count(~in_core, block_weight).alias("fringe_blocks"),
        _block_count(in_core, block_weight).alias("core_blocks"),
    )
    split_groups = checkpoint(
        block_counts.filter("fringe_blocks > 1 OR core_blocks > 0")
    )
    # Fringe blocks are numbered first, so each block pairs with a contiguous range of block indices starting at 0.
    block = F.when(in_core, fringe_blocks + _hash_bucket("core_blocks")).otherwise(
        _hash_bucket("fringe_blocks")
    )
    num_partners = F.when(in_core, fringe_blocks).otherwise(
        fringe_blocks + F.col("core_blocks")
    )
    block_assignments = (
        join_lookup_table(members, split_groups, split_groups.count(), "group", "left")
        .fillna({"fringe_blocks": 1, "core_blocks": 0})
        .select("group", "node", block.alias("block"), num_partners.alias("partners"))
        .filter("partners > 0")
    )
    tile_members = (
        fetch(block_assignments)
        .withColumn("partner", _explode_range("partners"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "node", *value_cols)
    )
    return _repartition_and_sort(tile_members, ["group", "low", "high"], F.col("node"))


def iter_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each tile in a ``tiles`` partition: its two block indices, then its members' blocks, nodes and values."""
    for (_, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
        yield low, high, *list(zip(*members))[3:]


def _block_count(condition: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight)


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _repartition_and_sort(
    rows: DataFrame, partition_cols: list[str], *sort_cols: Column
) -> DataFrame:
    """Repartition and sort with a fixed partition count, as these rows cost far more than their size suggests."""
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), *partition_cols
    ).sortWithinPartitions(*partition_cols, *sort_cols)


def _filter_core_members(
    core_test: CorePredicateFactory, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield ``(group, node)`` for each core member. Every block must start with its group's pivots."""
    for (group, _, is_pivot), block_rows in groupby(rows, itemgetter(0, 1, 2)):
        if is_pivot:
            in_core = core_test([value for *_, value in block_rows])
        else:
            yield from (
                (group, node) for *_, node, value in block_rows if in_core(value)
            )
