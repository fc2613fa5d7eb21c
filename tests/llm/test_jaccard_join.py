import random
from math import comb

import numpy as np
import pytest

from fleetgauge.llm import jaccard_join, queries
from fleetgauge.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from fleetgauge.llm.minhash import MinHashSimilarity
from fleetgauge.llm.tiles import tiles
from tests.llm.support import (
    run_reference_sql,
    documents,
    reference_tokenize,
    random_text,
)


def reference_clusters(texts):
    """Compare all pairs by brute force and return each text's index, cluster ID and neighbor count."""
    shingle_sets = []
    for text in texts:
        words = reference_tokenize(text)
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    adjacency = [
        [n for n, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[n] for n in neighbors) for neighbors in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (n, cluster_ids[n], len(neighbors) - 1) for n, neighbors in enumerate(adjacency)
    ]


def collect_clusters(spark, texts, **options):
    clusters_df = jaccard_classes(documents(spark, enumerate(texts)), **options)
    return sorted(
        map(tuple, clusters_df.select("doc_id", "class_id", "n_links").collect())
    )


def mutate_text(rng, text, n_changes):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_nodes", [1024, 16])
def test_matches_brute_force_reference(spark, block_nodes):
    rng = random.Random(5)
    variants = [
        mutate_text(rng, random_text(1, 200), rng.randint(0, 5)) for _ in range(150)
    ]
    chain = [random_text(2, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    exactly_at_threshold = [random_text(3, 8), random_text(3, 9)]
    shared_passage = [
        f"{random_text(4, 60)} {random_text(100 + n, 12)}" for n in range(40)
    ]
    edge_cases = [None, "", "?!", "?!", "...", "Two words", "two, WORDS!", "Été", "été"]
    long_texts = [
        random_text(5, 100_000),
        random_text(5, 95_000),
        random_text(5, 60_000),
    ]
    texts = [
        *variants,
        *chain,
        *exactly_at_threshold,
        *shared_passage,
        *edge_cases,
        *long_texts,
        *[random_text(6, 30)] * 50,
    ]
    rng.shuffle(texts)
    assert collect_clusters(
        spark, texts, block_nodes=block_nodes
    ) == reference_clusters(texts)


@pytest.mark.parametrize("strays", [0, 6])
def test_counts_dense_cluster_links_without_pairwise_comparison(
    spark, monkeypatch, strays
):
    tile_row_counts = []

    def spy_tiles(*args):
        tiles_df = tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "tiles", spy_tiles)
    rng = random.Random(8)
    dense_cluster = [
        mutate_text(rng, random_text(1, 300), rng.randint(1, 2)) for _ in range(200)
    ]
    texts = [
        *dense_cluster,
        *dense_cluster[:20],
        *(mutate_text(rng, random_text(1, 300), 6) for _ in range(strays)),
    ]
    assert collect_clusters(spark, texts, block_nodes=16) == reference_clusters(texts)
    # Each of the cluster's 13 blocks is paired with the single outlier block, which is also paired with itself.
    assert tile_row_counts[-1] <= (len(dense_cluster) + 14 * strays if strays else 0)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 50)
    rows = [
        (3, text),
        (3, text),
        (9, f"{text} more"),
        (None, text),
        (3, "another text"),
        (None, "without an id"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=str
    ) == sorted([rows[0], *rows[4:]], key=str)


def test_empty_input(spark):
    assert collect_clusters(spark, []) == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for n_matches in (10, 20, 26, 32):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        assert MinHashSimilarity().posteriors(32)[n_matches] == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), 1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = MinHashSimilarity()
    for seed in range(300):
        texts = [random_text(seed, n_words).encode() for n_words in (204, 164, 84)]
        signatures = np.array(
            [similarity.signature(similarity.shingles(text)) for text in texts]
        )
        assert similarity.survivors(signatures, 0, np.array([1, 2])).tolist() == [1]


@pytest.mark.parametrize(("jaccard", "bound"), [(0.8, 1 / 40_000), (0.85, 1 / 50e6)])
def test_false_negative_rate_is_within_documented_bound(jaccard, bound):
    similarity = MinHashSimilarity()
    survival_probs = np.ones(1)
    for start, stop, min_matches in similarity.steps:
        n = stop - start
        survival_probs = np.convolve(
            survival_probs,
            [comb(n, m) * jaccard**m * (1 - jaccard) ** (n - m) for m in range(n + 1)],
        )
        survival_probs[:min_matches] = 0
    assert (1 - survival_probs.sum()) + (
        1 - jaccard**similarity.band_rows
    ) ** similarity.bands < bound


def test_query_matches_reference_sql(spark, data_dir):
    actual = sorted(map(tuple, queries.similar_documents(spark, data_dir).collect()))
    assert actual == run_reference_sql(data_dir, "similar_documents")
    assert any(n_links for *_, n_links in actual)
