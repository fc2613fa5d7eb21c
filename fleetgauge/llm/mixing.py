"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative word
count of its queue up to and including it, divided by the source's target. Sorting all queues by that time interleaves
them so that every prefix of the mix has the target proportions. The mix ends when the word budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import null_to_empty
from fleetgauge.llm.documents import doc_key, unique_column_name
from fleetgauge.llm.ordering import with_running_totals
from fleetgauge.llm.skew import join_lookup_table
from fleetgauge.runtime import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per sampled document and ``epoch``, with its 1-based ``position``."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row."""
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("size").alias("taken")
        )
        return self.sized.join(sampled_words, "row_id", "left").select(
            "identity.doc_key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "identity.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows once per sampled epoch, adding or overwriting ``epoch`` and ``position``."""
        join_key = unique_column_name(self.docs, "_identity")
        unique_docs = (
            self.docs.drop("epoch", "position")
            .withColumn(join_key, _doc_source_key())
            .dropDuplicates([join_key])
        )
        scheduled = self.schedule.select(
            F.col("identity").alias(join_key), "epoch", "position"
        )
        return unique_docs.join(scheduled, join_key).drop(join_key)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) with a budget of ``share`` times their word count.

    ``weights`` is either a mapping from source to weight (0 for missing sources) or a sequence assigned round-robin
    to the sources in code point order. The budget is allocated by weight, with each source capped at ``max_epochs``
    times its size and any excess redistributed to the others by weight. Documents are never split, so a source may
    fall short of its target by less than one document, and the others use that slack proportionally.

    Words are separated by ASCII whitespace. Null and empty texts have no words and are never sampled. A null source
    is treated as its own source and sorts last. Duplicate rows each count, and ids may be null. Ties in finish time
    are broken by source. The same seed gives the same mix regardless of partitioning. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "give at least one weight, no negative weight or share, and at least one epoch"
        )
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = checkpoint(
        docs.select(
            _doc_source_key().alias("identity"),
            F.struct(F.col("source").isNull().alias("unnamed"), "source").alias(
                "queue"
            ),
            word_count,
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    sources = checkpoint(
        _with_weights(
            doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
        )
    )
    source_count, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    budget = share * (total_words or 0)
    sized_docs = join_lookup_table(
        doc_sizes, _with_targets(sources, budget, max_epochs), source_count, "queue"
    )
    return MixPlan(
        docs, sized_docs, _build_schedule(sized_docs, budget, max_epochs, seed)
    )


def _doc_source_key() -> Column:
    return F.struct(doc_key(), "source")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("queue.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in weights])
    ranked = with_running_totals(sources, ["queue"], {"rank": F.lit(1)})
    return ranked.withColumn(
        "weight", weight_cycle[(F.col("rank") - 1) % len(weights)]
    ).drop("rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are raised until the uncapped sources absorb the remaining budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap < weight * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _build_schedule(
    sized_docs: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    entries = (
        sized_docs.filter("size > 0 AND target > 0")
        .select(
            "row_id",
            "identity",
            "queue",
            "size",
            "target",
            F.explode(F.lit([*range(max_epochs)])).alias("epoch"),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
    )
    queued = with_running_totals(
        entries, ["epoch", "draw", "row_id"], {"served": F.col("size")}, per="queue"
    )
    finish_times = queued.withColumn("finish", F.col("served") / F.col("target")).drop(
        "served", "target", "draw"
    )
    interleaved = with_running_totals(
        finish_times,
        ["finish", "queue"],
        {"spent": F.col("size"), "position": F.lit(1)},
    )
    return interleaved.filter(F.col("spent") <= budget).select(
        "position", "row_id", "identity", "epoch", "size", "finish"
    )
