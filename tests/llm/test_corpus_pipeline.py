import pytest

import corpus_pipeline
from tests.llm.support import documents, random_text, read_test_table

LATIN = "abcdefghik"
CYRILLIC = "абвгдежзик"
LEAKED_TEXT = random_text(900, 15, LATIN)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


def run_stages(spark, docs_df, folder):
    """Return each stage's output rows, re-adding the extra columns before running the next stage."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes[:5] == docs_df.dtypes[:5]
        assert result_df.columns[5:] == (
            ["epoch", "position"] if name == "source_mixing" else []
        )
        results[name] = result_df.collect()
        docs_df = documents(spark, [row[:5] for row in results[name]])
    return results


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, folder):
    footer = random_text(901, 9, LATIN)
    clean_rows = [
        (
            n,
            random_text(n, 80, (LATIN, CYRILLIC)[n % 2]),
            ("la", "cy")[n % 2],
            f"s{n % 3}",
        )
        for n in range(30)
    ]
    clean_rows += [
        (None, random_text(30, 80, LATIN)),
        (31, f"{random_text(31, 30_000, LATIN)}\n{footer}", "la", "s0"),
    ]
    dropped_by_stage = {
        "language_id": [
            (40, None, "la"),
            (41, "", "la"),
            (42, "12 34"),
            (43, "中文的文本"),
        ],
        "line_dedup": [(44, clean_rows[0][1], "la")],
        "near_duplicates": [(45, f"{clean_rows[2][1]} ab cd", "la"), clean_rows[4]],
        "decontamination": [(46, f"{random_text(46, 50, LATIN)} {LEAKED_TEXT}", "la")],
    }
    row_with_footer = (47, f"{random_text(47, 50, LATIN)}\n{footer}!", "la")
    remaining_rows = [
        *clean_rows,
        row_with_footer,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    results = run_stages(spark, documents(spark, remaining_rows), folder)
    for name, rows in dropped_by_stage.items():
        for row in rows:
            remaining_rows.remove(row)
        assert sorted(str(row.doc_id) for row in results[name]) == sorted(
            str(row[0]) for row in remaining_rows
        )
    retained = {row.doc_id: row for row in results["decontamination"]}
    assert retained[47].text == random_text(47, 50, LATIN) and retained[
        47
    ].n_chars == len(retained[47].text)
    assert retained[None].lang == "la"
    mixed_rows = results["source_mixing"]
    assert sorted(row.position for row in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )
    assert {row.epoch for row in mixed_rows} == {0, 1} and all(
        row[:5] == tuple(retained[row.doc_id]) for row in mixed_rows
    )


def test_every_stage_handles_empty_input(spark, folder):
    assert not any(run_stages(spark, documents(spark, []), folder).values())


def test_end_to_end_on_recorded_documents(spark, small_dir):
    mixed_rows = corpus_pipeline.run(spark, small_dir).filter("epoch = 0").collect()
    lines = [
        line for row in mixed_rows for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert len(mixed_rows) > len(read_test_table(small_dir, "documents")) / 2
