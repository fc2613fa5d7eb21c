import random
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.fingerprints import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import documents, get_physical_plan, random_text, uses_python_udf

SPARK_HASH_SEED = 42


def ngram_hash(tokens):
    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxh64_intdigest(
            token.encode(), SPARK_HASH_SEED
        )

    return (reduce(update_hash, tokens, 0) + 2**63) % 2**64 - 2**63


def reference_fingerprint(text, k, window):
    """Compute a winnowing fingerprint naively, hashing each k-gram and scanning each window independently."""
    tokens = (text or "").lower().split()
    hashes = [
        ngram_hash(tokens[start : start + k])
        for start in range(max(len(tokens) - k + 1, 1))
        if tokens
    ]
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected = {
        min(reversed(positions), key=lambda pos: hashes[pos] >> 31)
        for positions in windows
        if positions
    }
    return [(pos, hashes[pos]) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(4, 5), (1, 1), (2, 30), (20, 3)])
def test_matches_reference_winnowing(spark, k, window):
    rng = random.Random(3)
    texts_with_ties = [" ".join(rng.choices("ab", k=size)) for size in range(45)]
    texts = [
        None,
        "",
        " \n",
        "One",
        "Été 😀 中文",
        "la " * 40,
        random_text(1, 3000),
        *texts_with_ties,
    ]
    for row in fingerprint_documents(
        documents(spark, enumerate(texts)), k, window
    ).collect():
        assert list(map(tuple, row.fingerprint)) == reference_fingerprint(
            row.text, k, window
        )


def test_always_locates_shared_eight_token_passage(spark):
    passages = [random_text(seed, 8) for seed in range(100)]
    rows = [
        (
            f"{random_text(-n - 1, 11)} {passage} {random_text(500 + n, 9)}",
            f"{passage} x y",
        )
        for n, passage in enumerate(passages)
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string").select(
        fingerprint("a"), fingerprint("b")
    )
    for fingerprint_a, fingerprint_b in pairs_df.collect():
        assert {(pos - 11, hash_value) for pos, hash_value in fingerprint_a} & set(
            map(tuple, fingerprint_b)
        )


def test_similarity_and_string_format(spark):
    text = random_text(1, 400)
    rows = [
        (text, text.upper()),
        (text, text[: len(text) // 2] + random_text(2, 200)),
        (text, random_text(3, 400)),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame([*rows, (None, "a")], "a string, b string")
    actual = pairs_df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b")),
        format_fingerprint(fingerprint("b")),
    ).collect()
    assert [row[0] for row in actual] == [1, pytest.approx(1 / 3, abs=0.06), 0, 1, 0]
    assert [row[1] for row in actual[-2:]] == ["", f"0:{ngram_hash('a') % 2**64:X}"]


def test_very_long_texts_are_not_truncated(spark):
    docs_df = documents(spark, [(1, random_text(1, 200_000)), (2, "中" * 240_000)])
    last_positions = (
        fingerprint_documents(docs_df)
        .select(F.element_at("fingerprint", -1)["position"])
        .collect()
    )
    assert last_positions[0][0] >= 200_000 - 8 and last_positions[1][0] == 10_000 - 4


def test_preserves_rows_and_columns_without_shuffle_or_python_udf(spark):
    result_df = fingerprint_documents(
        documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    )
    assert [(row.doc_id, row.words) for row in result_df.collect()] == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert "Exchange" not in get_physical_plan(result_df) and not uses_python_udf(
        result_df
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
