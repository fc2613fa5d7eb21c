"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that match on a band of their MinHash signatures share an LSH bucket. Within a bucket, signatures are compared
   incrementally, and a pair is pruned once it is unlikely to reach the threshold. This step needs no text.
3. The remaining pairs group nodes into *candidate components*. Only their texts are fetched, once each, and exact
   similarities within each component determine which nodes are linked.

Pairs are never materialized as rows. Buckets and components are compared in the bounded tiles of
``fleetgauge.llm.tiles``, and a tile returns one row per node: its link count in that tile and one edge of a spanning
forest. The core of a large bucket contains the nodes that pass pruning against its first node, so they are already
connected. The core of a large component contains the nodes close enough to a common centre that every pair is provably
linked, so their links are counted without pairwise comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetgauge.llm.columns import null_to_empty
from fleetgauge.llm.components import connected_components, find_local_roots
from fleetgauge.llm.documents import doc_key, select_distinct_documents
from fleetgauge.llm.minhash import SIGNATURE_TYPE, MinHashSimilarity
from fleetgauge.llm.skew import SaltedJoin, join_lookup_table
from fleetgauge.llm.tasks import map_rows, map_values
from fleetgauge.llm.tiles import iter_tiles, find_cores, tiles
from fleetgauge.runtime import broadcast_if_small, checkpoint

# Number of shingles that count as one node when sizing a block of texts.
_SHINGLES_PER_NODE = 2048
_MATRIX_CELLS = 1 << 22


def jaccard_classes(
    docs_df: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_nodes: int = 1024,
) -> DataFrame:
    """Return the near-duplicate class and link counts for each row of ``docs_df``.

    ``n_links`` counts the other rows at or above the similarity threshold, and ``n_copies`` counts those with identical
    shingles. A class is a connected component of linked rows; ``class_id`` is its smallest ``doc_id``, and ``is_first``
    flags that document. ``doc_key`` and ``doc_id`` identify the row. ``block_nodes`` affects only task size.

    Words are compared over the full text, ignoring ASCII case and punctuation. A text shorter than the shingle size
    forms one shingle. A text without words is linked only to identical texts, and null is treated as empty. Duplicate
    rows count as copies of each other. Null ids sort last, so ``class_id`` is null only if no member has an id. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs_df.select(
        doc_key(), null_to_empty("text").cast("binary").alias("text")
    )
    sketch = map_values(
        F.col("text"),
        partial(_compute_signatures, similarity),
        "content binary, size long, signature binary",
    )
    sketches_df = checkpoint(
        texts.select("doc_key", sketch.alias("sketch")).select("doc_key", "sketch.*")
    )
    nodes_df = checkpoint(
        sketches_df.groupBy("content", "size", "signature")
        .agg(F.min("doc_key").alias("doc_key"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components_df = connected_components(
        _find_candidate_edges(nodes_df, similarity, block_nodes)
    )
    verified_df = checkpoint(
        _verify_candidates(texts, nodes_df, components_df, similarity, block_nodes)
    )
    doc_count = sketches_df.count()
    content_join = SaltedJoin(
        sketches_df.select("doc_key", "content"), "content", doc_count
    )
    return content_join.join(
        _build_duplicate_classes(nodes_df, verified_df, doc_count)
    ).select(
        "doc_key",
        "doc_key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        "n_copies",
        (F.col("doc_key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` class, choosing the smallest id and preserving all columns."""
    return select_distinct_documents(
        docs_df, jaccard_classes(docs_df, similarity).filter("is_first")
    )


def _compute_signatures(
    similarity: MinHashSimilarity, texts: Iterator[bytes]
) -> Iterator[tuple]:
    for text in texts:
        shingles = similarity.shingles(text)
        if len(shingles):
            yield xxh3_128_digest(shingles.tobytes()), len(
                shingles
            ), similarity.signature(shingles).tobytes()
        else:
            yield xxh3_128_digest(text, seed=1), 0, None


def _find_candidate_edges(
    nodes_df: DataFrame, similarity: MinHashSimilarity, block_nodes: int
) -> DataFrame:
    """Return edges with the same connected components as the candidate pairs that pass pruning."""

    def fetch_signatures(rows: DataFrame) -> DataFrame:
        return rows.join(nodes_df.select("node", "signature"), "node")

    band_bytes = similarity.band_rows * SIGNATURE_TYPE.itemsize
    band_keys = [
        F.xxhash64(F.lit(i), F.substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    ]
    bands_df = nodes_df.filter("size > 0").select(
        "node", F.explode(F.array(*band_keys)).alias("group")
    )
    bucket_sizes_df = bands_df.groupBy("group").agg(
        F.count("*").alias("count"), F.min("node").alias("root")
    )
    buckets_df = checkpoint(bucket_sizes_df.filter("count > 1"))
    candidates_df = join_lookup_table(bands_df, buckets_df, buckets_df.count(), "group")
    members_df = checkpoint(candidates_df).withColumn("weight", F.lit(1))

    # Near-duplicates share a bucket in every band, usually with the same root, so test each (root, node) pair once.
    large_buckets_df = members_df.filter(F.col("count") > block_nodes).select(
        F.col("root").alias("group"), "node", "weight"
    )
    cores_df = find_cores(
        large_buckets_df.distinct(),
        block_nodes,
        fetch_signatures,
        "signature",
        partial(_build_pivot_predicate, similarity),
    )
    core_edges_df = cores_df.withColumnRenamed("group", "root")
    flagged_df = members_df.join(
        core_edges_df.withColumn("in_core", F.lit(True)), ["root", "node"], "left"
    )
    tiles_df = tiles(flagged_df, block_nodes, fetch_signatures, "signature")
    return map_rows(
        tiles_df, partial(_prune_tiles, similarity), "node long, root long"
    ).unionByName(core_edges_df)


def _verify_candidates(
    texts: DataFrame,
    nodes_df: DataFrame,
    components_df: DataFrame,
    similarity: MinHashSimilarity,
    block_nodes: int,
) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` for each tile or core in which a node has verified links."""

    def fetch_texts(rows: DataFrame) -> DataFrame:
        keys_df = checkpoint(
            rows.join(members_df.select("node", "doc_key", "copies"), "node")
        )
        # Deduplicate, since duplicate input rows would return a node's text more than once.
        return texts.join(
            broadcast_if_small(keys_df, keys_df.count()), "doc_key"
        ).dropDuplicates(rows.columns)

    weight = F.greatest(F.col("size") / _SHINGLES_PER_NODE, F.lit(1)).alias("weight")
    candidates_df = nodes_df.join(components_df, "node").withColumnRenamed(
        "component", "group"
    )
    members_df = checkpoint(
        candidates_df.select("node", "doc_key", "copies", "group", weight)
    )
    cores_df = find_cores(
        members_df,
        block_nodes,
        fetch_texts,
        "text",
        partial(_build_centre_predicate, similarity),
    )
    flagged_df = members_df.join(
        cores_df.select("node", F.lit(True).alias("in_core")), "node", "left"
    )
    tiles_df = tiles(flagged_df, block_nodes, fetch_texts, "copies", "text")
    tile_links_df = map_rows(
        tiles_df, partial(_verify_tiles, similarity), "node long, root long, links long"
    )
    return tile_links_df.unionByName(_count_core_links(flagged_df.filter("in_core")))


def _build_pivot_predicate(
    similarity: MinHashSimilarity, pivots: list[bytes]
) -> Callable[[bytes], bool]:
    def passes_pruning(signature: bytes) -> bool:
        pair = np.frombuffer(pivots[0] + signature, SIGNATURE_TYPE).reshape(2, -1)
        return len(similarity.survivors(pair, 0, np.array([1]))) > 0

    return passes_pruning


def _build_centre_predicate(
    similarity: MinHashSimilarity, pivots: list[bytes]
) -> Callable[[bytes], bool]:
    """Build a predicate such that any two texts that satisfy it are guaranteed to be linked.

    The centre C is the set of shingles found in a majority of the pivots. Two texts that lack m and m' shingles of C
    and have e and e' extra shingles share at least |C| - m - m' of at most |C| + e + e' shingles. Their similarity
    reaches the threshold t if each satisfies m + t * e < (1 - t) * |C| / 2.
    """
    shingles, counts = np.unique(
        np.concatenate([similarity.shingles(text) for text in pivots]),
        return_counts=True,
    )
    centre = shingles[2 * counts > len(pivots)]
    threshold = similarity.threshold

    def is_near_centre(text: bytes) -> bool:
        text_shingles = similarity.shingles(text)
        overlap = len(np.intersect1d(text_shingles, centre, assume_unique=True))
        return (
            len(centre) - overlap + threshold * (len(text_shingles) - overlap)
            < (1 - threshold) * len(centre) / 2
        )

    return is_near_centre


def _count_core_links(cores_df: DataFrame) -> DataFrame:
    """Count links within each core, where every node is linked to all documents of the other nodes."""
    totals_df = checkpoint(
        cores_df.groupBy("group").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
    )
    joined_df = join_lookup_table(cores_df, totals_df, totals_df.count(), "group")
    return joined_df.select(
        "node", "root", (F.col("documents") - F.col("copies")).alias("links")
    ).filter("links > 0")


def _prune_tiles(
    similarity: MinHashSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for *_, nodes, signature_bytes in iter_tiles(rows):
        signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_TYPE).reshape(
            len(nodes), -1
        )
        roots = find_local_roots(len(nodes), partial(similarity.survivors, signatures))
        yield from (
            (node, nodes[root])
            for node, root in zip(nodes, roots)
            if node != nodes[root]
        )


def _verify_tiles(
    similarity: MinHashSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for low_block, high_block, blocks, nodes, copies, texts in iter_tiles(rows):
        indices_by_block = [
            np.flatnonzero(np.equal(blocks, block)) for block in (low_block, high_block)
        ]
        adjacency = _build_adjacency_matrix(
            [similarity.shingles(text) for text in texts],
            *indices_by_block,
            similarity.threshold
        )
        roots = find_local_roots(
            len(nodes),
            lambda node, candidates, adjacency=adjacency: candidates[
                adjacency[node, candidates]
            ],
        )
        link_counts = (adjacency @ np.array(copies)).tolist()
        yield from (
            (node, nodes[root], count)
            for node, root, count in zip(nodes, roots, link_counts)
            if count
        )


def _build_adjacency_matrix(
    shingle_sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Build a symmetric adjacency matrix of the links between the sets indexed by ``left`` and by ``right``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = np.zeros((len(left), len(right)))
    for incidence in _iter_incidence_slices(shingle_sets, sizes):
        overlap += incidence[left] @ incidence[right].T
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    adjacency[np.ix_(left, right)] = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _iter_incidence_slices(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column slices of the binary incidence matrix: one row per set, one column per shingle in multiple sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entry_mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]]
    column_count = int(is_shared.sum())
    slice_width = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, column_count, slice_width):
        in_slice = (columns >= start) & (columns < start + slice_width)
        matrix = np.zeros(
            (len(shingle_sets), min(slice_width, column_count - start)), np.float32
        )
        matrix[rows[in_slice], columns[in_slice] - start] = 1
        yield matrix


def _build_duplicate_classes(
    nodes_df: DataFrame, verified_df: DataFrame, doc_count: int
) -> DataFrame:
    """Return each ``content`` hash with the ``first`` document of its class, ``n_links`` and ``n_copies``."""
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(verified_df.select("node", "root")).join(
        link_counts_df, "node"
    )
    representatives_df = (
        components_df.join(nodes_df, "node")
        .groupBy("component")
        .agg(F.min("doc_key").alias("first"))
    )
    return nodes_df.join(
        SaltedJoin(components_df, "component", doc_count).join(representatives_df),
        "node",
        "left",
    ).select(
        "content",
        F.coalesce("first", "doc_key").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
    )
