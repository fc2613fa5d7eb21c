import zlib

import numpy as np
import pytest

from fleetgauge.llm import queries, string_kernel
from fleetgauge.llm.language import fit_language_model, identify_languages
from tests.llm.support import documents, get_physical_plan, random_text, read_test_table

# Synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abklмнопé"}


@pytest.fixture(scope="module")
def examples():
    return [
        (random_text(n, 5 + n, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for n in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    noise = [
        (None, "dd"),
        ("123", "dd"),
        (random_text(99, 30, "xyz"), None),
        examples[0],
    ]
    return fit_language_model(
        documents(spark, [(n, *row) for n, row in enumerate(examples + noise)])
    )


def kernel(row_texts, column_texts):
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    column_ngrams = list(map(extract_ngrams, column_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in column_ngrams]
            for a in map(extract_ngrams, row_texts)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, examples, model
):
    texts, labels = zip(*examples)
    targets = np.array([[label == lang for lang in LETTERS] for label in labels], float)
    unseen_texts = [
        random_text(100 + n, 3 + n, alphabet)
        for alphabet in LETTERS.values()
        for n in range(10)
    ]
    expected = kernel(unseen_texts, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    predictions = sorted(
        identify_languages(documents(spark, enumerate(unseen_texts)), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        lang for lang in LETTERS for _ in range(10)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1).clip(0, 1), abs=0.01
    )


def test_edge_case_rows(spark, model):
    mixed_text = f"{random_text(1, 8, LETTERS['aa'])} " * 8000 + random_text(
        2, 2000, LETTERS["cc"]
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, "IJKL JILK", "aa"),
        (3, "IJKL JILK", "aa"),
        (4, mixed_text),
    ]
    predictions_df = identify_languages(
        documents(spark, [*rows, (5, "中文的文本")]), model
    )
    *predictions, unseen_lang_row = predictions_df.collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "cc",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert unseen_lang_row.lang_pred in LETTERS and unseen_lang_row.score < 0.1
    assert (
        unseen_lang_row._prediction == "extra"
        and "Exchange" not in get_physical_plan(predictions_df)
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    expected = string_kernel.spectrum(random_text(1, 200), 4)
    monkeypatch.setattr(string_kernel, "_CHARS_AT_ONCE", 7)
    assert string_kernel.spectrum(random_text(1, 200), 4).tolist() == expected.tolist()


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_test_table(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)
