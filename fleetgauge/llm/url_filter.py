"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on the URLs that the rules allow and another on those they block. A URL's
score is its per-character log-likelihood under the blocked model minus that under the allowed model. A holdout set of
rule-labeled URLs calibrates the blocking threshold. The models are stored as DataFrames and applied with joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.columns import ascii_lower, null_to_empty
from fleetgauge.llm.skew import join_lookup_table
from fleetgauge.runtime import checkpoint

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# Control characters pad the start and mark the end of a URL.
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_THRESHOLD_STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    max_order: int = 4,
    min_context_count: int = 2,
    num_folds: int = 5,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``log_ratio`` and
    ``threshold``. The longest matching rule takes precedence, and block rules win ties. The models use contexts of up
    to ``max_order`` characters that were seen at least ``min_context_count`` times. One in ``num_folds`` rule-labeled
    URLs is held out by hash to select the threshold with the lowest balanced error rate; the threshold is 0 if the
    holdout set lacks either class. A score equal to the threshold is allowed. If either class has no training URLs,
    the threshold is null and every URL without a matching rule is allowed.

    A URL that is null or has no ``://`` gets an empty host and path and is scored as is, with null treated as empty.
    The full URL is scored. Duplicate rows are counted separately, and IDs may be null. Other columns are ignored, and
    empty input produces empty output.
    """
    urls = checkpoint(_apply_rules(pages, rules, num_folds))
    padded = F.concat(F.lit(_START * max_order), "spelling", F.lit(_END))
    ngram_array = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1
    )
    ngrams = urls.select(
        "row_id", "label", "calibrates", F.explode(ngram_array).alias("gram")
    )
    training_counts = [
        F.count_if((F.col("label") == verdict) & ~F.col("calibrates")).alias(verdict)
        for verdict in VERDICTS
    ]
    ngram_counts = checkpoint(ngrams.groupBy("gram").agg(*training_counts))
    num_ngrams, *class_totals = ngram_counts.agg(
        F.count("*"), *map(F.sum, VERDICTS)
    ).first()

    scored_ngrams = join_lookup_table(
        ngrams,
        _compute_log_ratios(ngram_counts, max_order, min_context_count),
        num_ngrams,
        "gram",
    )
    scores = scored_ngrams.groupBy("row_id").agg(
        F.round(F.avg("log_ratio"), 9).alias("log_ratio")
    )
    scored_urls = checkpoint(urls.drop("spelling").join(scores, "row_id"))
    threshold = F.lit(
        _calibrate_threshold(scored_urls) if all(class_totals) else None
    ).cast("double")
    verdict = F.coalesce(
        "label", F.when(F.col("log_ratio") > threshold, BLOCK), F.lit(ALLOW)
    )
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        threshold.alias("threshold"),
    )


def _apply_rules(pages: DataFrame, rules: Sequence[Rule], num_folds: int) -> DataFrame:
    """Parse each URL and add its matching ``rule``, verdict (``label``) and normalized model input (``spelling``)."""
    url = null_to_empty("url")
    host = F.col("host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_array = F.array(
        *(
            F.struct(*map(F.lit, (rule.host, rule.path, rule.verdict)))
            for rule in sorted_rules
        )
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        ascii_lower(F.regexp_replace(url, "^[A-Za-z]*://", "")).alias("spelling"),
    )
    best_match = F.get(
        F.filter(
            rule_array.cast("array<struct<host string, path string, verdict string>>"),
            matches_rule,
        ),
        0,
    )
    return parsed_urls.withColumn("winner", best_match).select(
        *parsed_urls.columns,
        F.concat("winner.host", "winner.path").alias("rule"),
        F.col("winner.verdict").alias("label"),
        (F.pmod(F.xxhash64("spelling"), F.lit(num_folds)) == 0).alias("calibrates"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def _compute_log_ratios(
    ngram_counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute each n-gram's log P(last character | context) under the blocked model minus that under the allowed one.

    Lower-order counts are summed from the distinct n-grams. Witten-Bell smoothing interpolates each context with the
    next shorter one, giving the shorter one more weight when more distinct characters have followed the context.
    """
    suffixes = ngram_counts.withColumn(
        "order", F.explode(F.lit([*range(max_order + 1)]))
    ).withColumn("ending", F.right("gram", F.col("order") + 1))
    # Window partitions stay small: each context has at most one row per character.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        count = F.col(verdict)
        total = F.sum(count).over(context_window)
        distinct_chars = F.count_if(count > 0).over(context_window)
        return F.struct(
            count.alias("seen"), total.alias("total"), distinct_chars.alias("variety")
        ).alias(verdict)

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        smoothed_prob = (stats["seen"] + stats["variety"] * lower_order_prob) / (
            stats["total"] + stats["variety"]
        )
        return F.when(
            stats["total"] >= max(min_context_count, 1), smoothed_prob
        ).otherwise(lower_order_prob)

    def compute_log_prob(verdict: str) -> Column:
        return F.log(
            F.aggregate(
                F.col("levels")[verdict], F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate
            )
        )

    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    return (
        suffixes.drop(*VERDICTS)
        .join(
            suffix_counts.select("ending", *map(build_context_stats, VERDICTS)),
            "ending",
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("order", *VERDICTS))).alias("levels"))
        .select(
            "gram",
            (compute_log_prob(BLOCK) - compute_log_prob(ALLOW)).alias("log_ratio"),
        )
    )


def _calibrate_threshold(scored_urls: DataFrame) -> float:
    """Return the midpoint between adjacent score bins that minimizes the balanced error rate on the holdout set.

    Scores are mean log count ratios, so the collected histogram has at most a few thousand bins.
    """
    histogram = sorted(
        scored_urls.filter("calibrates AND label IS NOT NULL")
        .groupBy(F.round(F.col("log_ratio") / _THRESHOLD_STEP))
        .agg(*(F.count_if(F.col("label") == verdict) for verdict in VERDICTS))
        .collect()
    )
    total_allowed, total_blocked = (
        sum(row[column] for row in histogram) for column in (1, 2)
    )
    threshold, best_gain, gain = 0.0, 0, 0
    for (score_bin, allowed, blocked), (next_bin, *_) in zip(histogram, histogram[1:]):
        gain += allowed * total_blocked - blocked * total_allowed
        if gain > best_gain:
            threshold = (score_bin + next_bin) / 2 * _THRESHOLD_STEP
            best_gain = gain
    return threshold
