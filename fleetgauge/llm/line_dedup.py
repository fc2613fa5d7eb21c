"""Remove lines that duplicate an earlier line in the corpus, either exactly or within edit distance 1.

Two lines are one edit apart only if deleting at most one character from each yields the same deletion *variant*.
Variants are hashed into join keys, the edit distance is verified, and the earliest line is kept.

A line has one variant per character, and almost none of them match another line. Two filters prune those up front
with no false negatives, because both lines equal their shared variant on either side of the edit:

1. The variant's first or last half is unaffected by the edit, so the lines share a prefix or suffix hash (``anchor``).
2. The edit falls in one block of the variant, so the lines share a hash of everything outside that block (``frame``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import indices, let
from fleetgauge.llm.documents import doc_key, with_document_results
from fleetgauge.llm.skew import join_lookup_table
from fleetgauge.runtime import broadcast_if_small, checkpoint

# Anchor lengths are rounded down to a multiple of this, so a line and its variants usually have the same two anchors.
_ANCHOR_STEP = 8
_MIN_BLOCK = 8
# An edit code records how a line maps to a variant: the 0-based position of the deletion, or one of these sentinels.
_UNCHANGED, _ANY_DELETION = -1, -2


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line of ``docs`` that is within ``max_edits`` (0 or 1) character edits of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by line number. An earlier line counts as a match even
    if it is itself removed. ``text`` is replaced, and ``n_lines`` and ``dropped_lines`` (0-based line numbers) are
    added, overwriting any columns with those names. All other columns pass through.

    Blank lines are always kept, and lines are compared in full regardless of length. A null text stays null and has
    no lines; a text with every line removed becomes empty. Rows with the same id and text are treated as one document
    and get the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = docs.select(doc_key(), "text")
    unique_lines = _find_first_occurrences(texts)
    if max_edits:
        unique_lines = checkpoint(unique_lines)
        candidates = _find_candidate_lines(texts, unique_lines)
        unique_lines = unique_lines.join(
            _find_near_duplicate_lines(_find_shared_blocks(candidates)),
            "place",
            "left_anti",
        )
    return with_document_results(
        docs, _group_lines_by_document(unique_lines), _build_output_columns
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _line_location() -> Column:
    return F.struct("doc_key", "line_no").alias("place")


def _group_lines_by_document(locations: DataFrame) -> DataFrame:
    return (
        locations.select("place.*")
        .groupBy("doc_key")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first location (``place``) and the ``anchors`` of each distinct line. Only hashes are shuffled."""
    line, length = F.col("line"), F.col("length")
    anchor_lengths = [
        F.floor((length - deleted) / (2 * _ANCHOR_STEP)) * _ANCHOR_STEP
        for deleted in (0, 1)
    ]
    anchors = [
        F.xxhash64(F.lit(side), slice_fn(line, n))
        for n in anchor_lengths
        for side, slice_fn in enumerate((F.left, F.right))
    ]
    return (
        texts.select("doc_key", F.posexplode(_lines()).alias("line_no", "line"))
        .filter(_has_content(line))
        .withColumn("length", F.length(line))
        .groupBy(
            F.unhex(F.md5(line)).alias("digest"),
            F.array_distinct(F.array(*anchors)).alias("anchors"),
        )
        .agg(F.min(_line_location()).alias("place"))
        .drop("digest")
    )


def _find_candidate_lines(texts: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return the location (``place``) and text of each distinct line that shares an anchor with another."""
    line_anchors = unique_lines.select("place", F.explode("anchors").alias("anchor"))
    locations = checkpoint(
        _filter_repeated_keys(line_anchors, "anchor").select("place")
    )
    line_nos_by_doc = broadcast_if_small(
        _group_lines_by_document(locations), locations.count()
    )
    selected_lines = let(
        _lines(),
        lambda lines: F.transform(
            "line_nos", lambda n: F.struct(n.alias("line_no"), lines[n].alias("line"))
        ),
    )
    candidates = (
        texts.join(line_nos_by_doc, "doc_key")
        .select("doc_key", F.inline(selected_lines))
        .select(_line_location(), "line")
    )
    return checkpoint(candidates.repartition("place"))


def _filter_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    repeated_keys = checkpoint(df.groupBy(key).count().filter("count > 1").select(key))
    return join_lookup_table(df, repeated_keys, repeated_keys.count(), key, "left_semi")


def _find_shared_blocks(candidates: DataFrame) -> DataFrame:
    """Return the blocks in which a line may differ from another: ``place``, ``frame``, ``core`` and ``deleted``.

    Blocks are defined over the variant, which has ``size`` characters after removing ``deleted`` (0 or 1). The block
    width is roughly the square root of that size. ``core`` is the original line's substring within the block.
    """
    line = F.col("line")
    size = F.col("size")
    width = F.col("width")
    start = F.col("start")
    core_size = width + F.col("deleted")
    blocks = (
        candidates.withColumn("deleted", F.explode(F.lit([0, 1])))
        .withColumn("size", F.length(line) - F.col("deleted"))
        .withColumn(
            "width", F.greatest(F.ceil(F.sqrt(size)).cast("int"), F.lit(_MIN_BLOCK))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), size, width)))
        .select(
            "place",
            "deleted",
            "size",
            F.xxhash64(
                size, start, F.left(line, start), F.substr(line, start + core_size + 1)
            ).alias("frame"),
            F.substr(line, start + 1, core_size).alias("core"),
        )
    )
    return checkpoint(_filter_repeated_keys(blocks, "frame"))


def _find_near_duplicate_lines(blocks: DataFrame) -> DataFrame:
    """Return the locations of lines that are one edit away from an earlier line.

    Lines that produce a variant by deleting at the same position differ by a substitution, and each differs from the
    variant itself by an insertion. A line is therefore compared only with the earliest line for each compatible edit
    code, which avoids an all-pairs join on common variants. The frames already match, so only the cores are verified.
    """
    core = F.col("core")
    position = F.col("position")
    has_deletion = F.col("deleted") == 1
    positions = F.when(has_deletion, indices(F.length(core))).otherwise(
        F.lit([_UNCHANGED])
    )
    variant_core = F.when(
        has_deletion, F.overlay(core, F.lit(""), position + 1, 1)
    ).otherwise(core)
    variants = blocks.withColumn("position", F.explode(positions))

    def build_join_keys(deletion_code: int, unchanged_code: int) -> DataFrame:
        edit_codes = F.when(
            has_deletion, F.array(position, F.lit(deletion_code))
        ).otherwise(F.lit([unchanged_code]))
        join_key = F.xxhash64("frame", variant_core, "way").alias("variant")
        return variants.withColumn("way", F.explode(edit_codes)).select(
            join_key, "size", "place", "core"
        )

    variant_groups = build_join_keys(_ANY_DELETION, _UNCHANGED).groupBy(
        "variant", "size"
    )
    earliest = variant_groups.agg(F.min(F.struct("place", "core")).alias("earliest"))
    return (
        build_join_keys(_UNCHANGED, _ANY_DELETION)
        .join(earliest, ["variant", "size"])
        .filter(
            (F.col("earliest.place") < F.col("place"))
            & (F.levenshtein("core", "earliest.core", 1) >= 0)
        )
        .select("place")
    )


def _build_output_columns(kept: Column) -> dict[str, Column]:
    def get_dropped_line_nos(lines: Column) -> Column:
        non_blank_line_nos = F.filter(
            indices(F.size(lines)), lambda n: _has_content(lines[n])
        )
        return F.array_except(
            non_blank_line_nos, F.coalesce(kept["line_nos"], F.array())
        )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            indices(F.size(lines)), get_dropped_line_nos(lines)
        )
        return F.when(
            lines.isNotNull(),
            F.array_join(F.transform(retained_line_nos, lambda n: lines[n]), "\n"),
        )

    return {
        "text": let(_lines(), rebuild_text),
        "n_lines": F.coalesce(F.array_size(_lines()), F.lit(0)).cast("long"),
        "dropped_lines": let(_lines(), get_dropped_line_nos),
    }
