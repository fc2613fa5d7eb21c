import random
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from fleetgauge.llm.columns import words
from fleetgauge.llm.components import connected_components, find_local_roots
from fleetgauge.llm.ordering import with_running_totals
from fleetgauge.llm.queries import read_repartitioned_documents
from tests.llm.support import reference_tokenize, get_physical_plan


def test_words_splits_on_all_and_only_ascii_separators(spark):
    delimited_texts = [f"{char}Ab{char}{char}c{char}" for char in map(chr, range(256))]
    texts = [None, "", "  ", "ÉTÉ İ ΟΔΟΣ 😀A", *delimited_texts]
    actual = (
        spark.createDataFrame(zip(texts), "text string").select(words("text")).collect()
    )
    assert [row[0] for row in actual] == [reference_tokenize(text) for text in texts]


def test_repartitions_single_file_input_but_not_multi_file_input(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for n_files in (1, parallelism):
        spark.range(0, 600, 1, n_files).toDF("doc_id").write.parquet(
            f"{tmp_path}/{n_files}/documents.parquet"
        )
        docs_df = read_repartitioned_documents(spark, f"{tmp_path}/{n_files}")
        doc_ids, partition_ids = zip(
            *docs_df.select("doc_id", F.spark_partition_id()).collect()
        )
        assert sorted(doc_ids) == list(range(600)) and len(set(partition_ids)) > 1
        assert ("Exchange" in get_physical_plan(docs_df)) == (n_files == 1)


def test_running_totals_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, None, "a", "b"]), step, rng.randint(0, 9))
        for step in range(20_000)
    ]
    df = spark.createDataFrame(rows, "name string, step int, amount long")
    totals_df = with_running_totals(
        df, ["step"], {"total": F.col("amount")}, per="name"
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    for name in (None, "a", "b"):
        group_totals = sorted(
            (row.step, row.total) for row in actual if row.name == name
        )
        assert [total for _, total in group_totals] == list(
            accumulate(row[2] for row in rows if row[0] == name)
        )
    assert len({row.task for row in actual if row.name is None}) > 1


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(10, 70), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (999, 100),
        (5, 5),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert actual == dict.fromkeys(path, 10) | dict.fromkeys(
        [999, *range(100, 140)], 100
    )


def test_local_roots_resolve_transitively():
    edges = {(0, 3), (3, 1), (2, 4)}

    def get_neighbors(node, candidates):
        return np.array(
            [
                other
                for other in candidates
                if (node, other) in edges or (other, node) in edges
            ],
            int,
        )

    assert find_local_roots(6, get_neighbors).tolist() == [0, 0, 2, 0, 2, 5]
