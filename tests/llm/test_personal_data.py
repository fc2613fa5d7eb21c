import hashlib
import random
import re

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.personal_data import BootstrapSettings, find_personal_data, redact
from tests.llm.support import documents, random_text, read_test_table, uses_python_udf

# All addresses and numbers in this file are synthetic test data.
SEEDS_ONLY = BootstrapSettings(iterations=0)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, bootstrap):
    pii_df = find_personal_data(documents(spark, enumerate(texts)), bootstrap)
    return [spans for _, spans in sorted(pii_df.select("doc_id", "spans").collect())]


def test_seed_spans_match_reference_and_do_not_overlap_bootstrapped_spans(spark):
    rng = random.Random(8)
    fragments = [
        "a@b.co",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "256",
        "0000",
        " to ",
        *"@._+- 17é😀\n",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)),
    ]
    for text, spans in zip(
        texts, collect_spans(spark, texts, BootstrapSettings(iterations=1)), strict=True
    ):
        seed_spans = [span[:3] for span in spans if span.is_seed]
        assert seed_spans == reference_spans(text)
        for span in spans:
            assert span.is_seed or not any(
                start < span.end and span.start < end for _, start, end in seed_spans
            )


def test_very_long_inputs_do_not_hang_or_overflow(spark):
    long_prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "b-" * 150_000,
        random_text(1, 100_000),
    ]
    texts = [f"{prefix}; to@example.org" for prefix in long_prefixes]
    *actual, repeated_email_spans = collect_spans(
        spark, [*texts, "a@b.co " * 20_000], SEEDS_ONLY
    )
    assert [[span[:3] for span in spans] for spans in actual] == [
        [("email", len(t) - 14, len(t))] for t in texts
    ]
    assert [span.start for span in repeated_email_spans] == list(range(0, 140_000, 7))


@pytest.mark.parametrize(
    ("iterations", "second_hand"), [(1, set()), (3, {("phone", "0171/555-777")})]
)
def test_bootstrapping_finds_new_identifiers_from_seed_contexts(
    spark, iterations, second_hand
):
    local_numbers = [f"(030) 555 01{n:02d}" for n in range(8)]
    texts = [f"Please call me on +49 30 55502{n:02d} today." for n in range(12)]
    texts += [f"Write to user{n}@example.org soon" for n in range(6)]
    texts += [
        f"You can call me on {number}. Or just ring {number} now"
        for number in local_numbers
    ]
    texts += ["Write to admin@intranet instead", "Well, just ring 0171/555-777"]
    texts += ["Invoice 2024-10-0042 is due", random_text(1, 99)]
    actual = collect_spans(spark, texts, BootstrapSettings(iterations=iterations))
    bootstrapped = [
        (span, text)
        for text, spans in zip(texts, actual)
        for span in spans
        if not span.is_seed
    ]
    expected = (
        {("phone", number) for number in local_numbers}
        | {("email", "admin@intranet")}
        | second_hand
    )
    assert {
        (span.kind, text[span.start : span.end]) for span, text in bootstrapped
    } == expected
    assert all(0.5 < span.confidence < 1 for span, _ in bootstrapped)


def test_duplicate_rows_null_ids_and_redaction(spark):
    rows = [
        (1, "😀 10.0.0.1 or a@b.co!"),
        (1, "😀 10.0.0.1 or a@b.co!"),
        (1, "clean"),
        (None, "x@1.2.3.4 y"),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    pii_df = find_personal_data(docs_df, SEEDS_ONLY)
    assert sorted((row.doc_id or 0, len(row.spans)) for row in pii_df.collect()) == [
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 0),
    ]
    redacted_df = redact(docs_df, pii_df)
    assert redacted_df.columns == docs_df.columns and not uses_python_udf(redacted_df)
    texts = sorted(row.text or "" for row in redacted_df.collect())
    assert texts == [
        "",
        "<EMAIL><IP> y",
        "clean",
        "😀 <IP> or <EMAIL>!",
        "😀 <IP> or <EMAIL>!",
    ]


def test_empty_input(spark):
    assert collect_spans(spark, [], BootstrapSettings()) == []


def test_query_matches_reference_rules(spark, data_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for doc in read_test_table(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
