"""Find benchmark passages in training documents by joining on winnowed fingerprints and extending the matches.

The join strategy depends on the size of the benchmark fingerprints. If they can be broadcast with their context words,
the join needs no shuffle. If only their hashes can, documents are prefiltered to matching hashes before the shuffle.
Otherwise a regular shuffle join is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import words
from fleetgauge.llm.documents import doc_key, exclude_documents
from fleetgauge.llm.winnowing import winnow
from fleetgauge.runtime import broadcast_if_small, checkpoint

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, span: int = 10, k: int = 6
) -> DataFrame:
    """Find the words in each document that match a passage in ``benchmark_df`` (``item_id``, ``text``).

    A passage is ``span`` consecutive words of an item, or the whole item if it is shorter. Both sides are winnowed
    with windows that cover exactly one passage, so every occurrence selects the same ``k``-gram in the document and
    in the item. Each match is then extended in both directions by comparing words, so there are no false negatives
    and hash collisions are rejected. ``k`` trades fingerprint count against spurious candidates and does not affect
    the result.

    Returns one row per document: ``doc_key``, ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched
    words as zero-based ``start`` and exclusive ``end``) and ``item_ids`` (distinct, sorted).

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows count once on both sides.
    Items with a null id still match but are omitted from ``item_ids``. An empty benchmark produces no matches.
    Other columns are ignored.
    """
    if not 1 <= k <= min(span, 63):
        raise ValueError("k must be from 1 to the span, and below 64")
    items_df = benchmark_df.select("item_id", words("text").alias("words"))
    item_fingerprints_df = checkpoint(
        _build_fingerprint_contexts(
            items_df, F.array(F.least(F.size("words"), F.lit(span))), k
        )
        .filter("hash IS NOT NULL")
        .select(
            "item_id",
            "length",
            "hash",
            F.col("before").alias("item_before"),
            F.col("after").alias("item_after"),
        )
        .distinct()
    )
    payload = F.concat(
        "item_before", "item_after", F.array(F.col("item_id").cast("string"))
    )
    row_bytes = (
        F.octet_length(F.array_join(payload, "")) + F.size(payload) * _BYTES_PER_VALUE
    )
    lengths, row_count, total_bytes = item_fingerprints_df.agg(
        F.collect_set("length"), F.count("*"), F.sum(row_bytes)
    ).first()

    tokenized_df = docs_df.select(doc_key(), words("text").alias("words"))
    doc_fingerprints_df = _build_fingerprint_contexts(
        tokenized_df, F.lit(sorted(lengths)).cast("array<int>"), k
    )
    # Keep each document's first row even if unmatched, so a single pass also reports uncontaminated documents.
    if (total_bytes or 0) <= _MAX_BROADCAST_BYTES:
        item_fingerprints_df = F.broadcast(item_fingerprints_df)
    elif row_count * _BYTES_PER_VALUE <= _MAX_BROADCAST_BYTES:
        hashes_df = F.broadcast(
            item_fingerprints_df.select(F.col("hash").alias("item_hash")).distinct()
        )
        joined_df = doc_fingerprints_df.join(
            hashes_df, F.col("hash") == F.col("item_hash"), "left"
        )
        doc_fingerprints_df = joined_df.filter("item_hash IS NOT NULL OR is_first")
    hits_df = doc_fingerprints_df.join(
        item_fingerprints_df, ["length", "hash"], "left"
    ).filter("item_after IS NOT NULL OR is_first")
    extended_hits_df = hits_df.select(
        "doc_key",
        "n_words",
        "item_id",
        "length",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    return _aggregate_hits_by_document(extended_hits_df)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, span: int = 10, k: int = 6
) -> DataFrame:
    """Drop the rows of ``docs_df`` that contain a benchmark passage, leaving the others unchanged."""
    contaminated_df = checkpoint(
        find_contamination(docs_df, benchmark_df, span, k)
        .filter("n_hit > 0")
        .select("doc_key")
    )
    return exclude_documents(
        docs_df, broadcast_if_small(contaminated_df, contaminated_df.count())
    )


def _build_fingerprint_contexts(
    tokenized_df: DataFrame, lengths: Column, k: int
) -> DataFrame:
    """Return one row per passage length and fingerprint, with enough context for any passage containing the k-gram.

    ``before`` holds the preceding words in reverse order, and ``after`` starts at the k-gram. A text without words
    still produces one row.
    """

    def select_fingerprints(length: Column) -> Column:
        ngram_size = F.least(length, F.lit(k))
        fingerprints = winnow(F.col("words"), ngram_size, length - ngram_size + 1)
        return F.transform(
            fingerprints, lambda fingerprint: fingerprint.withField("length", length)
        )

    position = F.col("mark.position")
    length = F.col("mark.length")
    lookback = F.least(position, F.greatest(length - k, F.lit(0)))
    fingerprints_df = tokenized_df.select(
        "*", F.flatten(F.transform(lengths, select_fingerprints)).alias("marks")
    )
    return fingerprints_df.select(
        "*", F.posexplode_outer("marks").alias("number", "mark")
    ).select(
        *tokenized_df.drop("words").columns,
        F.size("words").cast("long").alias("n_words"),
        (F.coalesce("number", F.lit(0)) == 0).alias("is_first"),
        "mark.*",
        F.reverse(F.slice("words", position - lookback + 1, lookback)).alias("before"),
        F.slice("words", position + 1, length).alias("after"),
    )


def _common_prefix_length(first: str, second: str) -> Column:
    matches = F.zip_with(first, second, lambda left, right: left.eqNullSafe(right))
    return F.array_position(F.array_append(matches, False), False) - 1


def _aggregate_hits_by_document(hits_df: DataFrame) -> DataFrame:
    is_full_match = F.col("end") - F.col("start") >= F.col("length")
    doc_hits_df = hits_df.groupBy("doc_key", "n_words").agg(
        F.collect_set(F.when(is_full_match, F.struct("start", "end"))).alias("runs"),
        F.sort_array(F.collect_set(F.when(is_full_match, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    run_positions = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["start"], run["end"] - 1))
    )
    hit_positions = F.col("hit")
    starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        inclusive_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
    return doc_hits_df.withColumn(
        "hit", F.sort_array(F.array_distinct(run_positions))
    ).select(
        "doc_key",
        "doc_key.doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
