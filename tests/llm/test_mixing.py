import random
from collections import Counter

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.mixing import mix_sources
from tests.llm.support import documents, read_test_table


def reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {
            source: scale * weights[source] for source in uncapped_sources
        }
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(
        ["Z", "a", "b10", "b9", "é", None], [1, 30, 3, 10, 20, 8], k=3000
    )
    return [
        (n, "w " * rng.randint(1, 40), None, source) for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return queries.plan_training_mix(documents(spark, rows))


def test_source_allocations_match_capped_targets(rows, mix):
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in mix.summary().collect():
        assert row.size == len(rows[row.doc_id][1].split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
    weights = {"Z": 5, "a": 2, "b10": 1, "b9": 5, "é": 2, None: 1}
    assert targets == pytest.approx(
        reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    )
    assert sampled_sizes["Z"] == targets["Z"] == 2 * sizes["Z"]
    assert sampled_sizes == pytest.approx(targets, abs=60)
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 40


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    targets = {row.source: row.target for row in mix.summary().collect()}
    schedule = sorted(mix.schedule.collect(), key=lambda entry: entry.position)
    cumulative_sizes, epochs = Counter(), Counter()
    for entry in schedule:
        source = entry.identity.source
        cumulative_sizes[source] += entry.size
        assert (
            entry.finish == cumulative_sizes[source] / targets[source]
            and entry.epoch >= epochs[source]
        )
        epochs[source] = entry.epoch
    assert [entry.position for entry in schedule] == list(range(1, len(schedule) + 1))
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )


def test_order_depends_only_on_seed(spark, rows, mix):
    def collect_order(mix_plan):
        return sorted(
            mix_plan.documents().select("position", "doc_id", "epoch").collect()
        )

    docs_df = documents(spark, rows[::-1]).repartition(7)
    assert (
        collect_order(queries.plan_training_mix(docs_df))
        == collect_order(mix)
        != collect_order(mix_sources(docs_df, (5, 2, 1), 1.5, 2, seed=1))
    )


def test_edge_case_rows_and_named_weights(spark):
    rows = [
        (1, "a\tb c", None, "s"),
        (1, "a\tb c", None, "s"),
        (None, "x " * 300_000, None, None),
    ]
    rows += [
        (2, None, None, "s"),
        (3, " ", None, "blank"),
        (4, "left out", None, "other"),
    ]
    mix = mix_sources(
        documents(spark, rows), {"s": 1, None: 1, "blank": 9}, share=5, max_epochs=2
    )
    assert sorted(
        (row.doc_id or 0, row.size, row.target, row.taken)
        for row in mix.summary().collect()
    ) == [
        (0, 300_000, 600_000, 600_000),
        (1, 2, 8, 4),
        (1, 2, 8, 4),
        (2, 0, 8, 0),
        (3, 0, 0, 0),
        (4, 2, 0, 0),
    ]
    ordered_rows = mix.documents().orderBy("position").collect()
    assert [(row.doc_id, row.epoch) for row in ordered_rows] == [
        (1, 0),
        (1, 0),
        (None, 0),
        (1, 1),
        (1, 1),
        (None, 1),
    ]
    assert {row.target for row in ordered_rows} == {"extra"}


def test_empty_input(spark):
    mix = queries.plan_training_mix(documents(spark, []))
    assert mix.summary().collect() == mix.documents().collect() == []


def test_query_covers_every_document(spark, small_dir):
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_test_table(small_dir, "documents")
    }
    actual = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in actual} == sizes
    assert (
        0
        <= 1.5 * sum(sizes.values()) - sum(row.taken for row in actual)
        < max(sizes.values())
    )
