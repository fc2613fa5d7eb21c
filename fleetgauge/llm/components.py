"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.skew import SaltedJoin
from fleetgauge.runtime import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node with an edge to another node.

    ``edges_df`` has two node columns. Large-star and small-star steps alternate until the graph is a star forest
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each step is an aggregation and a salted
    join, so no task collects all of a node's neighbours, and the edge count never grows.
    """
    node_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    parents_df = checkpoint(directed_df.filter("node != parent").distinct())
    edge_count = parents_df.count()
    while not _is_star_forest(parents_df):
        parents_df = checkpoint(
            _small_star(_large_star(parents_df, edge_count), edge_count)
        )
    roots_df = parents_df.select(F.col("parent").alias("node"), "parent").distinct()
    return parents_df.unionByName(roots_df).withColumnRenamed("parent", "component")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_parent").alias("has_parent")
    )
    return degrees_df.filter("has_parent AND degree > 1").isEmpty()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return (
        SaltedJoin(edges_df, "parent", edge_count)
        .join(grandparents_df, "left")
        .select("node", F.coalesce("smallest", "parent").alias("parent"))
    )


def _small_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = SaltedJoin(edges_df, "node", edge_count).join(
        _get_min_parents(edges_df)
    )
    return joined_df.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def find_local_roots(
    node_count: int, get_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``node_count`` - 1.

    ``get_neighbours(node, candidates)`` returns the ``candidates`` adjacent to ``node``. Only unvisited nodes are
    passed as candidates, so a dense group needs about one call.
    """
    roots = np.full(node_count, -1)
    unvisited = np.arange(node_count)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        roots[root], frontier = root, [root]
        while frontier and len(unvisited):
            neighbours = get_neighbours(frontier.pop(), unvisited)
            if len(neighbours):
                roots[neighbours] = root
                frontier.extend(neighbours)
                unvisited = unvisited[roots[unvisited] < 0]
    return roots
