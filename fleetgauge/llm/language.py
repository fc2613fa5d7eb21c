"""Language identification using kernel ridge regression with a string kernel.

Languages are fitted one-vs-rest. The Nystroem method restricts the solution to the span of a few landmark texts: with
K the kernel between training texts and landmarks, L the kernel between landmarks and Y the one-hot labels, the
coefficients A solve (K^T K + ridge * L) A = K^T Y. Executors accumulate K^T K and K^T Y, whose sizes depend only on
the landmarks.

A text's scores are its kernel values times A. The kernel is itself a product of presence matrices, so the product of
the landmark matrix and A is precomputed, and a batch of texts is scored with a single matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.documents import unique_column_name
from fleetgauge.llm.string_kernel import Vocabulary, iter_batches, spectrum, union
from fleetgauge.llm.tasks import map_rows, map_values
from fleetgauge.runtime import checkpoint

UNDETERMINED = "und"
_TRAINING_TASKS = 8
_SAMPLE_HASH_BUCKETS = 1 << 40
# Oversampling factor for the initial pre-shuffle filter, which relies on approximate counts.
_SAMPLE_MARGIN = 1.25


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its ``languages``, plus the hash slot and per-language weights of each landmark n-gram."""

    languages: tuple[str, ...]
    max_order: int
    slots: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    per_language: int = 2000,
    landmarks: int = 512,
    max_order: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``per_language`` rows for each language.

    ``doc_id`` is used only for sampling. Rows with a null ``lang`` or no letters are ignored, and duplicate texts
    count once. If no usable rows remain, the model has no languages. There must be at least as many ``landmarks``
    as languages.
    """
    sample_df = checkpoint(
        _sample_training_texts(labelled_df, per_language, landmarks, max_order)
    )
    landmark_rows = sample_df.orderBy("rank", "lang").limit(landmarks).collect()
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    spectra = [np.frombuffer(row.spectrum, np.uint32) for row in landmark_rows]
    slots = union(spectra)
    weights = np.zeros((len(slots), len(languages)), np.float32)
    if not landmark_rows:
        return LanguageModel(languages, max_order, slots, weights)

    basis = _Landmarks.of(slots, spectra)
    basis_broadcast = labelled_df.sparkSession.sparkContext.broadcast(vars(basis))
    partial_sums_df = map_rows(
        sample_df.select("lang", "spectrum"),
        partial(_compute_normal_equations, basis_broadcast, languages),
        "sums binary",
    )
    normal_equations = sum(
        np.frombuffer(row.sums).reshape(len(spectra), -1)
        for row in partial_sums_df.collect()
    )
    basis_broadcast.unpersist()

    vocabulary = Vocabulary(slots)
    landmark_kernel = np.vstack(
        [basis.kernel(vocabulary, batch) for batch in iter_batches(spectra)]
    )
    gram, moments = np.hsplit(normal_equations, [len(spectra)])
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, moments, rcond=1e-12
    )[0]
    for landmark, row in zip(spectra, coefficients):
        weights[vocabulary.numbers(landmark)] += row / np.sqrt(len(landmark))
    return LanguageModel(languages, max_order, slots, weights)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, adding or replacing the ``lang_pred`` and ``score`` columns.

    Only ``text`` is read, and it is never truncated. ``score`` is the highest regression output, clipped to [0, 1];
    ties resolve to the first language in code point order. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Duplicate rows are preserved, and no shuffle is needed.
    """
    temp_col = unique_column_name(docs_df, "_prediction")
    output_cols = {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    return (
        docs_df.withColumn(temp_col, _prediction(docs_df, model))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _null_if_no_letters(text_col: str) -> Column:
    """Return the text as valid UTF-8 if it contains a letter, otherwise null."""
    return F.when(F.col(text_col).rlike(r"\p{L}"), F.make_valid_utf8(text_col))


def _sample_training_texts(
    labelled_df: DataFrame, per_language: int, landmarks: int, max_order: int
) -> DataFrame:
    """Return ``lang``, per-language ``rank`` and ``spectrum`` for a stratified sample, prefiltered before shuffling."""
    hashed_df = labelled_df.filter("lang IS NOT NULL").select(
        "lang", "text", F.xxhash64("doc_id").alias("draw")
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(landmarks + 1)
        .collect()
    )
    if len(counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    fractions = {lang: _SAMPLE_MARGIN * per_language / count for lang, count in counts}
    fraction_map = F.map_from_arrays(
        F.lit([*fractions]).cast("array<string>"),
        F.lit([*fractions.values()]).cast("array<double>"),
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample_df = (
        hashed_df.filter(
            F.pmod("draw", F.lit(_SAMPLE_HASH_BUCKETS))
            < fraction_map[F.col("lang")] * _SAMPLE_HASH_BUCKETS
        )
        .select("lang", _null_if_no_letters("text").alias("text"))
        .filter("text IS NOT NULL")
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= per_language)
        .repartition(_TRAINING_TASKS)
    )

    def compute_spectra(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (lang, rank, spectrum(text, max_order).tobytes())
            for lang, text, rank in rows
        )

    return map_rows(
        sample_df, compute_spectra, "lang string, rank int, spectrum binary"
    )


@dataclass(frozen=True)
class _Landmarks:
    """The bit-packed landmark presence matrix (one row per n-gram) and the n-gram count of each landmark."""

    slots: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, spectra: list[np.ndarray]) -> "_Landmarks":
        bits = np.zeros((len(slots), (len(spectra) + 7) // 8), np.uint8)
        for index, landmark in enumerate(spectra):
            bits[np.searchsorted(slots, landmark), index // 8] |= 128 >> index % 8
        return cls(slots, bits, np.array([len(landmark) for landmark in spectra]))

    def kernel(self, vocabulary: Vocabulary, spectra: list[np.ndarray]) -> np.ndarray:
        def unpack_presence(indices: np.ndarray) -> np.ndarray:
            return np.unpackbits(
                self.bits[indices], axis=1, count=len(self.sizes)
            ).astype(np.float32)

        return vocabulary.product(spectra, unpack_presence) / np.sqrt(self.sizes)


def _compute_normal_equations(
    shared: Broadcast, languages: tuple[str, ...], rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield one partition's partial sums of K^T K and K^T Y, stacked horizontally."""
    basis = _Landmarks(**shared.value)
    vocabulary = Vocabulary(basis.slots)
    sums = np.zeros((len(basis.sizes), len(basis.sizes) + len(languages)))
    examples = (
        (languages.index(lang), np.frombuffer(slots, np.uint32)) for lang, slots in rows
    )
    for batch in iter_batches(examples, lambda example: len(example[1])):
        labels, spectra = zip(*batch)
        kernel = basis.kernel(vocabulary, spectra)
        sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[list(labels)]])
    yield (sums.tobytes(),)


def _prediction(docs_df: DataFrame, model: LanguageModel) -> Column:
    languages = model.languages
    max_order = model.max_order
    if not languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    # The broadcast holds at most one row of weights per hash slot, regardless of corpus size.
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def predict(texts: Iterator[str | None]) -> Iterator[tuple]:
        slots, weights = model_broadcast.value
        vocabulary = Vocabulary(slots)
        for batch in iter_batches(
            slots[:0] if text is None else spectrum(text, max_order) for text in texts
        ):
            scores = vocabulary.product(batch, weights.__getitem__)
            top_scores = scores.max(axis=1).clip(0, 1).round(4).tolist()
            for ngrams, lang_index, score in zip(
                batch, scores.argmax(axis=1), top_scores
            ):
                yield (
                    (languages[lang_index], score)
                    if len(ngrams)
                    else (UNDETERMINED, 0.0)
                )

    return map_values(
        _null_if_no_letters("text"), predict, "lang_pred string, score double"
    )
