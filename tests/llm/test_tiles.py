from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from fleetgauge.llm.tiles import iter_tiles, find_cores, tiles


def with_last_digit(rows):
    return rows.withColumn("digit", (F.col("node") % 10).cast("string").cast("binary"))


def test_every_non_core_pair_appears_in_exactly_one_tile(spark):
    sizes = {"small": (5, 0), "loose": (60, 0), "mixed": (25, 70), "tight": (0, 50)}
    rows = [
        (group, node, 1, node >= non_core_size or None)
        for group, (non_core_size, core_size) in enumerate(sizes.values())
        for node in range(non_core_size + core_size)
    ]
    members_df = spark.createDataFrame(
        rows, "group long, node long, weight int, in_core boolean"
    )
    pair_counts = Counter()
    for low, high, blocks, nodes, groups in iter_tiles(
        tiles(
            members_df, 10, lambda df: df.withColumn("name", F.col("group")), "name"
        ).collect()
    ):
        assert len(nodes) < 40
        pairs = combinations(zip(nodes, blocks), 2)
        pair_counts.update(
            (groups[0], a, b)
            for (a, block_a), (b, block_b) in pairs
            if {block_a, block_b} == {low, high}
        )
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert pair_counts == Counter(expected)


def test_only_large_groups_have_cores_and_their_blocks_share_pivots(spark):
    rows = [
        *((1, node, 1) for node in range(3, 200)),
        *((2, node, 1) for node in range(10)),
    ]
    members_df = spark.createDataFrame(rows, "group long, node long, weight int")
    cores_df = find_cores(
        members_df, 10, with_last_digit, "digit", lambda pivots: pivots.__contains__
    )
    assert sorted(cores_df.collect()) == [
        (1, node) for node in range(200) if 3 <= node % 10 <= 7
    ]
