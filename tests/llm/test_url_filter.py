import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import queries
from fleetgauge.llm.url_filter import Rule, classify_urls
from tests.llm.support import (
    random_text,
    read_test_table,
    uses_python_udf,
    with_clashing_columns,
)

SPARK_HASH_SEED = 42
# All URLs in this file are synthetic test data.
EXAMPLE_RULES = [Rule("allow", "good"), Rule("block", "bad")]


def apply_url_rules(spark, urls, rules):
    pages = with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    return sorted(classify_urls(pages, rules).collect())


class ReferenceModel:
    """Witten-Bell smoothing over contexts of up to four characters that were seen at least twice."""

    def __init__(self, urls):
        self.followers = defaultdict(Counter)
        for url in urls:
            for contexts, char in self.steps(url):
                for context in contexts:
                    self.followers[context][char] += 1

    @staticmethod
    def steps(url):
        padded = "\x02" * 4 + url + "\x03"
        return [
            ([padded[pos - order : pos] for order in range(5)], padded[pos])
            for pos in range(4, len(padded))
        ]

    def chance(self, contexts, char):
        probability = 1 / 256
        for counts in map(self.followers.__getitem__, contexts):
            if counts.total() >= 2:
                probability = (counts[char] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return probability

    def mean_log_likelihood(self, url):
        return fmean(math.log(self.chance(*step)) for step in self.steps(url))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/a\nb://c.com/": ("net", "/es/a\nb://c.com/", "net/es/", "block"),
        "http://a.com?next=/en/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "http://É.net/es": ("É.net", "/es", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    for row, expected in zip(
        apply_url_rules(spark, cases, queries.URL_RULES), cases.values(), strict=True
    ):
        assert row[1 : len(expected) + 1] == expected and row.verdict in (
            "allow",
            "block",
        )


def test_scores_match_reference_models_and_classify_unseen_hosts(spark):
    rng = random.Random(9)

    def make_url(suffix, is_spam):
        words = (
            ["cheap", "pills", "casino", "win", "xxx"]
            if is_spam
            else ["news", "wiki", "library", "school", "docs"]
        )
        return f"{'-'.join(rng.sample(words, 2))}.{suffix}/{rng.choice(words)}/{rng.randrange(999)}é😀"

    labeled_urls = {
        is_spam: [make_url(suffix, is_spam) for _ in range(200)]
        for suffix, is_spam in (("good", False), ("bad", True))
    }
    urls = [
        *(make_url("org", n % 2) for n in range(100)),
        *labeled_urls[False],
        *labeled_urls[True],
    ]
    actual = apply_url_rules(spark, [f"https://{url}" for url in urls], EXAMPLE_RULES)

    def in_training_split(url):
        return (
            (xxh64_intdigest(url.encode(), SPARK_HASH_SEED) + 2**63) % 2**64 - 2**63
        ) % 5

    allow_model, block_model = (
        ReferenceModel(filter(in_training_split, labeled_urls[is_spam]))
        for is_spam in (False, True)
    )
    expected = [
        block_model.mean_log_likelihood(url) - allow_model.mean_log_likelihood(url)
        for url in urls
    ]
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-8)
    assert [row.verdict for row in actual[:100]] == ["allow", "block"] * 50
    assert max(expected[100:300]) < actual[0].threshold < min(expected[300:])


def test_handles_single_class_labels_long_urls_duplicates_and_null_ids(spark):
    rows = [
        (None, "http://a.bad/"),
        (1, "http://a.bad.org/"),
        (1, "http://a.bad.org/"),
        (2, random_text(1, 20_000)),
    ]
    result_df = classify_urls(
        spark.createDataFrame(rows, "page_id long, url string"), EXAMPLE_RULES
    )
    verdicts = sorted(
        (row.page_id or 0, row.verdict, row.threshold) for row in result_df.collect()
    )
    assert verdicts == [
        (0, "block", None),
        (1, "allow", None),
        (1, "allow", None),
        (2, "allow", None),
    ]
    assert not uses_python_udf(result_df)


def test_handles_tied_rules_and_empty_input(spark):
    assert (
        apply_url_rules(
            spark, ["http://a.org/"], [Rule("allow", "org"), Rule("block", "org")]
        )[0].verdict
        == "block"
    )
    assert apply_url_rules(spark, [], []) == []


def test_query_classifies_every_page(spark, data_dir):
    actual = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        page["page_id"] for page in read_test_table(data_dir, "pages")
    )
    assert (
        fmean(
            (row.log_ratio > row.threshold) == (row.verdict == "block")
            for row in actual
            if row.rule
        )
        > 0.8
    )
