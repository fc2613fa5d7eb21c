"""Find personal data: by strict rules first, then by the contexts in which those finds occur.

Matches of the rules are the *seeds*. Every other token that looks like an identifier is a *candidate*. The words
around each of them give lexical patterns, which form a bipartite graph with the identifiers. Each iteration scores a
pattern by the known identifiers it extracts, and lets the confident patterns vouch for the unknown ones, which then
support further patterns (Agichtein and Gravano, "Snowball", 2000). Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.columns import let, null_to_empty
from fleetgauge.llm.documents import doc_key, with_document_results
from fleetgauge.llm.skew import SaltedJoin
from fleetgauge.runtime import checkpoint, empty_dataframe


@dataclass(frozen=True)
class BootstrapSettings:
    """How far the seeds are extended.

    A pattern's confidence in a kind is ``support / (support + other kinds + unknown_weight * unknown + 1)``, over the
    distinct identifiers it extracts, each known one weighted by its own confidence. It is trusted from
    ``min_confidence`` on. An identifier's confidence is the chance that one of its trusted patterns is right, times
    ``decay``, so that evidence weakens with its distance from the seeds. No ``iterations`` leave only the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    decay: float = 0.9


class _RegexDetector(NamedTuple):
    """``pattern`` is searched in texts that match the cheap ``hint``; a match counts if ``accepts`` it."""

    hint: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), weigh),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.length(_extract_digits(value)).between(16, 19) & (luhn % 10 == 0)


# The look-behinds and possessive quantifiers change no match. They keep the search linear and the stack flat.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DETECTORS = {
    "email": _RegexDetector(
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _RegexDetector("[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _RegexDetector("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _RegexDetector(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}
PII_KINDS = tuple(_DETECTORS)

# A candidate is a token with a digit or an @, together with the groups of digits that follow it.
_TOKEN_PUNCTUATION = "_%+@.:/()-"
_TOKEN_CHAR = rf"[\p{{L}}\p{{N}}{_TOKEN_PUNCTUATION}]"
_CANDIDATE_DETECTOR = _RegexDetector(
    "[0-9@]",
    rf"(?<!{_TOKEN_CHAR})(?=[{_TOKEN_CHAR}&&[^0-9@]]*+[0-9@]){_TOKEN_CHAR}++(?:(?<=[0-9)]) (?=\(?[0-9]){_TOKEN_CHAR}++)*+",
    lambda value: F.length(value).between(7, 128),
)
_CONTEXT_CHARS = 48


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """One row per document: ``doc_key``, ``doc_id`` and the ``spans`` of personal data in its whole text.

    A span has ``kind`` (email, ip, card or phone), ``start`` and exclusive ``end`` in code points from 0, ``is_seed``
    and ``confidence``. Spans are sorted by kind in that order, then by start. The rules match leftmost and without
    overlap within a kind, and a match that fails its check is not retried. Seeds of different kinds may overlap; a
    discovered span overlaps no seed. A discovered identifier is marked wherever it occurs in the corpus, and equal
    evidence for two kinds goes to the later name in the alphabet.

    Null and empty texts have no spans. Rows with the same id and text count once, and ids may be null. Other columns
    are ignored, and no rows give no rows.
    """
    found = checkpoint(
        docs.select(
            doc_key(), _matches(null_to_empty("text")).alias("matches")
        ).dropDuplicates(["doc_key"])
    )
    mentions = checkpoint(_extract_mentions(found))
    seeds = mentions.filter("seed_kind IS NOT NULL").withColumns(
        {"kind": F.col("seed_kind"), "confidence": F.lit(1.0)}
    )
    discovered = SaltedJoin(mentions.filter("seed_kind IS NULL"), "value").join(
        _discover_identifiers(mentions, bootstrap)
    )

    span = F.struct(
        "kind",
        "start",
        "end",
        F.col("seed_kind").isNotNull().alias("is_seed"),
        "confidence",
    )
    ranked = F.struct(
        F.array_position(F.lit([*PII_KINDS]), F.col("kind")).alias("rank"),
        span.alias("span"),
    )
    spans = (
        seeds.unionByName(discovered)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(ranked)).alias("ranked"))
    )
    return found.join(spans, "doc_key", "left").select(
        "doc_key", "doc_key.doc_id", F.coalesce("ranked.span", F.array()).alias("spans")
    )


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each span of ``find_personal_data`` replaced by ``<KIND>``; other columns pass through."""

    def rewrite(spans: Column, chars: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            gap = F.slice(
                chars,
                done["end"] + 1,
                F.greatest(span["start"] - done["end"], F.lit(0)),
            )
            text = F.concat(
                done["text"],
                F.array_join(gap, ""),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            return F.struct(
                text.alias("text"), F.greatest(done["end"], span["end"]).alias("end")
            )

        def finish(done: Column) -> Column:
            return F.concat(
                done["text"],
                F.array_join(F.slice(chars, done["end"] + 1, F.size(chars)), ""),
            )

        by_start = F.array_sort(
            spans,
            lambda one, other: F.signum(one["start"] - other["start"]).cast("int"),
        )
        return F.aggregate(
            by_start,
            F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
            step,
            finish,
        )

    def columns(finding: Column) -> dict[str, Column]:
        redacted = let(
            F.split("text", ""), lambda chars: rewrite(finding["spans"], chars)
        )
        return {"text": F.when(finding.isNotNull(), redacted).otherwise(F.col("text"))}

    return with_document_results(docs, found.filter(F.size("spans") > 0), columns)


def _matches(text: Column) -> Column:
    """Every finder's matches, each with the length of the gap before it and the text on both sides."""

    def search(rule: str | None, finder: _RegexDetector) -> Column:
        def describe(gaps: Column, value: Column, number: Column) -> Column:
            return F.struct(
                F.lit(rule).cast("string").alias("seed_kind"),
                number.alias("number"),
                value.alias("match"),
                F.length(gaps[number]).alias("gap"),
                F.right(gaps[number], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[number + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        values = F.regexp_extract_all(text, F.lit(finder.pattern), 0)
        matches = let(
            F.split(text, finder.pattern),
            lambda gaps: F.transform(
                values, lambda value, number: describe(gaps, value, number)
            ),
        )
        return F.when(text.rlike(finder.hint), matches).otherwise(F.array())

    searches = [
        search(rule, finder)
        for rule, finder in [*_DETECTORS.items(), (None, _CANDIDATE_DETECTOR)]
    ]
    return F.when(text.rlike(_CANDIDATE_DETECTOR.hint), F.concat(*searches))


def _extract_mentions(found: DataFrame) -> DataFrame:
    """The accepted seeds and the candidates that touch none, with their places and ``patterns``."""
    match = F.col("match")
    value = F.col("value")
    kind = F.col("seed_kind")
    document = Window.partitionBy("doc_key")
    so_far = Window.partitionBy("doc_key", "seed_kind").orderBy("number")
    accepted = F.when(kind.isNull(), _CANDIDATE_DETECTOR.accepts(value))
    for rule, finder in _DETECTORS.items():
        accepted = accepted.when(kind == rule, finder.accepts(value))
    placed = (
        found.select("doc_key", F.inline("matches"))
        .repartition("doc_key")
        .withColumn(
            "start",
            (F.sum(F.col("gap") + F.length(match)).over(so_far) - F.length(match)).cast(
                "int"
            ),
        )
        .withColumn(
            "value",
            F.when(kind.isNull(), F.rtrim(match, F.lit(_TOKEN_PUNCTUATION))).otherwise(
                match
            ),
        )
        .withColumn("end", F.col("start") + F.length(value))
        .filter(accepted)
    )
    last_seed_end = F.max(F.when(kind.isNotNull(), F.col("end"))).over(
        document.orderBy("start")
    )
    next_seed_start = F.min(F.when(kind.isNotNull(), F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    on_seed = F.coalesce(
        (last_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    return (
        placed.withColumn("on_seed", on_seed)
        .filter(kind.isNotNull() | ~F.col("on_seed"))
        .select(
            "doc_key",
            "start",
            "end",
            "value",
            "seed_kind",
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """Two words of context are a pattern for any identifier; a single word only for those of the same shape."""
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_last = F.try_element_at(before, F.lit(-2))
    last = F.try_element_at(before, F.lit(-1))
    following = F.get(after, 0)
    slot = F.lit("*")
    space = F.lit(" ")
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "A"), "[0-9]", "9")
    return F.array_compact(
        F.array(
            F.concat(second_last, space, last, space, slot),
            F.concat(last, space, slot, space, following),
            F.concat(last, space, shape),
            F.concat(shape, space, following),
        )
    )


def _discover_identifiers(
    mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """``value``, ``kind`` and ``confidence`` of the candidates that the trusted patterns extract."""
    known = empty_dataframe(
        mentions.sparkSession,
        {"value": "string", "kind": "string", "confidence": "double"},
    )
    edges = checkpoint(
        mentions.select(F.explode("patterns").alias("pattern"), "value", "seed_kind")
        .groupBy("pattern", "value")
        .agg(F.max("seed_kind").alias("kind"))
    )
    seed_edges = edges.filter("kind IS NOT NULL").withColumn("confidence", F.lit(1.0))
    open_edges = edges.filter("kind IS NULL").drop("kind")
    by_value = SaltedJoin(open_edges, "value")
    by_pattern = SaltedJoin(open_edges, "pattern")
    for _ in range(bootstrap.iterations):
        trusted = _select_trusted_patterns(
            seed_edges.unionByName(by_value.join(known, "left")), bootstrap
        )
        confidence = F.round(
            (1 - F.product(1 - F.col("confidence"))) * bootstrap.decay, 6
        )
        votes = (
            by_pattern.join(trusted)
            .groupBy("value", "kind")
            .agg(confidence.alias("confidence"))
        )
        best = votes.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        known = checkpoint(best.select("value", "best.kind", "best.confidence"))
    return known


def _select_trusted_patterns(
    edges: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """``pattern``, its best ``kind`` and its ``confidence``, from edges whose kind is null where it is unknown."""
    # Decimal sums do not depend on the order of the rows, so a pattern at the threshold falls the same way every run.
    weight = F.coalesce("confidence", F.lit(bootstrap.unknown_weight)).cast(
        "decimal(8, 6)"
    )
    tallies = edges.groupBy("pattern", "kind").agg(F.sum(weight).alias("support"))
    scored = tallies.groupBy("pattern").agg(
        F.max(F.when(F.col("kind").isNotNull(), F.struct("support", "kind"))).alias(
            "best"
        ),
        F.sum("support").alias("total"),
    )
    confidence = (
        (F.col("best.support") / (F.col("total") + 1))
        .cast("double")
        .alias("confidence")
    )
    return scored.select("pattern", "best.kind", confidence).filter(
        F.col("confidence") >= bootstrap.min_confidence
    )
