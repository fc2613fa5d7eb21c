from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge import runtime
from fleetgauge.llm.jaccard_join import jaccard_classes
from fleetgauge.llm.line_dedup import dedup_lines
from fleetgauge.llm.mixing import mix_sources
from fleetgauge.llm.skew import SaltedJoin
from fleetgauge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from fleetgauge.runtime import session_defaults
from tests.llm.support import documents, random_text

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def always_salt(monkeypatch):
    monkeypatch.setattr(runtime, "_MAX_BROADCAST_ROWS", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, always_salt, how):
    keys = [*[1] * 300, *[99] * 200, *[None] * 200, *range(2, 40)]
    skewed_df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "key long, own long"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 10 AS found")
    joined_df = SaltedJoin(skewed_df, "key").join(lookup_df, how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("own", ["id", "0"])
def test_hot_key_is_spread_across_partitions_even_for_identical_rows(
    spark, always_salt, own
):
    skewed_df = spark.range(0, 4000, 1, 40).selectExpr("1L AS key", f"{own} AS own")
    with session_defaults(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = SaltedJoin(runtime.checkpoint(skewed_df), "key").join(
            spark.range(3).toDF("key")
        )
        partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 4000
    assert len(partition_sizes) >= 3 and max(partition_sizes.values()) < 2700


def test_salted_join_handles_empty_input(spark, always_salt):
    assert SaltedJoin(spark.range(0), "id").join(spark.range(3)).collect() == []


def judged_as_urls(docs):
    url = F.concat(F.lit("http://a."), "source", F.lit("/"), F.left("text", F.lit(20)))
    pages = docs.select(F.col("doc_id").alias("page_id"), url.alias("url"))
    return classify_urls(pages, [Rule(ALLOW, "com"), Rule(BLOCK, "net")])


@pytest.mark.parametrize(
    "operator",
    [
        dedup_lines,
        judged_as_urls,
        pytest.param(
            lambda docs: jaccard_classes(docs, block_nodes=16), id="jaccard_classes"
        ),
        pytest.param(
            lambda docs: mix_sources(docs, (5, 2, 1), 1.5, 2).summary(),
            id="mix_sources",
        ),
    ],
)
def test_results_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, monkeypatch, operator
):
    near_duplicates = [
        f"{random_text(1, 60)} {n}\nA line that all of them have" for n in range(40)
    ]
    texts = [
        *near_duplicates,
        *(random_text(100 + n, 30) for n in range(20)),
        *[random_text(2, 30)] * 30,
        None,
        "",
    ]
    docs = documents(
        spark,
        [
            (n, text, None, ("com", "com", "net", "org")[n % 4])
            for n, text in enumerate(texts)
        ],
    )
    expected = sorted(operator(docs).collect())
    monkeypatch.setattr(runtime, "_MAX_BROADCAST_ROWS", -1)
    assert sorted(operator(docs).collect()) == expected
