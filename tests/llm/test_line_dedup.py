import random
from os.path import commonprefix

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.line_dedup import dedup_lines
from tests.llm.support import documents, random_text, read_test_table, uses_python_udf


def within_one_edit(one, other):
    if abs(len(one) - len(other)) > 1:
        return False
    prefix_len = len(commonprefix([one, other]))
    return (
        one[prefix_len + (len(one) >= len(other)) :]
        == other[prefix_len + (len(other) >= len(one)) :]
    )


def reference_dedup(texts, is_duplicate=within_one_edit):
    """Deduplicate non-blank lines by brute force, comparing each with all earlier ones."""
    seen_lines, results = set(), []
    for text in texts:
        retained_lines = []
        for line in [] if text is None else text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def run_line_dedup(spark, texts, max_edits=1):
    return [
        row.text
        for row in sorted(
            dedup_lines(documents(spark, enumerate(texts)), max_edits).collect()
        )
    ]


def apply_random_edit(rng, line):
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


def test_matches_brute_force_reference(spark):
    rng = random.Random(4)
    lines = [
        "".join(rng.choices("ab é", k=size))
        for size in [*range(1, 140), *range(1, 20), 255, 256, 257]
    ]
    for _ in range(3):
        lines += [apply_random_edit(rng, line) for line in lines]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    assert (
        run_line_dedup(spark, texts)
        == reference_dedup(texts)
        != reference_dedup(texts, str.__eq__)
    )
    assert run_line_dedup(spark, texts, max_edits=0) == reference_dedup(
        texts, str.__eq__
    )


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    texts = []
    for size in (15, 16, 64, 65, 81, 82):
        for pos in range(size + 1):
            for edit_index, (inserted, n_deleted) in enumerate(
                [("#", 0), ("#", 1), ("", 1), ("##", 1)]
            ):
                line = random_text(size * 1000 + pos * 4 + edit_index, 40)[:size]
                texts.append(f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
    texts.append("the swapped pair\nthe sawpped pair")
    assert run_line_dedup(spark, texts) == [
        reference_dedup([text])[0] for text in texts
    ]


def test_keeps_only_first_of_many_near_duplicate_lines(spark):
    texts = [
        f"Visit us at gate {chr(0x4E00 + n)} of the main hall" for n in range(3000)
    ]
    assert run_line_dedup(spark, texts) == [texts[0]] + [""] * 2999


def test_null_blank_and_very_long_texts(spark):
    long_line = random_text(1, 40_000)
    texts = [
        None,
        "",
        "\n \n",
        "\n \n",
        "one\n\none\r\n\ntwo",
        long_line,
        f"{long_line[:-5]}#{long_line[-5:]}\nend",
    ]
    assert run_line_dedup(spark, texts) == [
        None,
        "",
        "\n \n",
        "\n \n",
        "one\n\n\ntwo",
        long_line,
        "end",
    ]


def test_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (None, "shared line\nown line"),
        (5, "first\nshared line\nfirst"),
        (5, "first\nshared line\nfirst"),
    ]
    deduped_df = dedup_lines(documents(spark, rows))
    assert sorted(
        (row.text, row.n_lines, row.dropped_lines, row.line, row._finding)
        for row in deduped_df.collect()
    ) == [
        ("first\nshared line", 3, [2], "extra", "extra"),
        ("first\nshared line", 3, [2], "extra", "extra"),
        ("own line", 2, [0], "extra", "extra"),
    ]
    assert not uses_python_udf(deduped_df)


def test_empty_input_and_invalid_max_edits(spark):
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(documents(spark, []), 2)


def test_query_matches_brute_force_reference(spark, small_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_test_table(small_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert [
        row.text
        for row in sorted(queries.deduplicated_lines(spark, small_dir).collect())
    ] == reference_dedup(texts)
