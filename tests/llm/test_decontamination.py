import random

import pytest

from fleetgauge.llm import decontamination, queries
from fleetgauge.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    run_reference_sql,
    documents,
    reference_tokenize,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def reference_hits(text, items, span):
    """Match benchmark n-grams by brute force. Return the word count, matched positions and matched item IDs."""
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        width = min(len(item_words), span)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def assert_matches_reference(spark, texts, items, span=10, k=6):
    actual = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items), span, k
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        matched_positions = [
            pos for start, end in row.spans for pos in range(start, end)
        ]
        assert (row.n_words, matched_positions, row.item_ids) == reference_hits(
            texts[row.doc_id], items, span
        )
        assert row.n_hit == len(matched_positions)
    return actual


@pytest.mark.parametrize(
    ("span", "k", "broadcast_bytes"), [(10, 6, 1 << 20), (10, 1, 0), (7, 7, 2000)]
)
def test_matches_brute_force_reference(spark, monkeypatch, span, k, broadcast_bytes):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(k)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(150)] + [
        "a " * 30
    ]
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate((6, 8, 9, 10, 11, 25))
    ]
    actual = assert_matches_reference(spark, texts, [*items, (9, "a " * 12)], span, k)
    assert 20 < sum(row.n_hit > 0 for row in actual) < len(actual)


def test_edge_case_texts_and_benchmark_items(spark):
    passage = random_text(1, 14)
    nine_words = " ".join(passage.split()[:9])
    texts = [None, "", "?!", passage.upper().replace(" ", ",\n"), nine_words]
    texts += ["un ÉTÉ chaud", "un été chaud", "x orphan"]
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, "été"),
        (4, None),
        (5, ""),
        (None, "orphan"),
    ]
    actual = assert_matches_reference(
        spark, [*texts, f"{random_text(2, 150_000)} {passage}"], items
    )
    assert {row.doc_id: row.n_hit for row in actual if row.n_hit} == {
        3: 14,
        6: 1,
        7: 1,
        8: 14,
    }


def test_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a leak"),
            (1, "a leak"),
            (1, "clean"),
            (None, "leak"),
            (None, "fine"),
            (2, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(7, "leak")])
    result_df = find_contamination(docs_df, benchmark_df)
    assert sorted((row.doc_id or 0, row.n_hit) for row in result_df.collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    assert not uses_python_udf(result_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in clean_df.collect()} == {"clean", "fine", None}


def test_empty_tables(spark):
    assert_matches_reference(spark, [], [(1, "a")])
    assert_matches_reference(spark, ["some words", None], [])


def test_query_matches_reference_sql(spark, data_dir):
    actual = sorted(
        map(tuple, queries.benchmark_contamination(spark, data_dir).collect())
    )
    assert actual == run_reference_sql(data_dir, "benchmark_contamination")
    assert any(row[-1] for row in actual)
