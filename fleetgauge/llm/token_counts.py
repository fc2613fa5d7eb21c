"""Count tokens without producing them.

An Aho-Corasick automaton lists every vocabulary piece in a word. The Viterbi recurrence runs over those matches and
keeps only the best score and its number of pieces for each prefix, so there is no lattice and no backtracking.

That is the tokenizer's own count for a unigram model. A BPE model chooses by merge order and not by total score, so
for it the same recurrence also follows the one path through the matches that merging can produce.

Pieces end where a word ends, so each distinct word of a batch of texts is solved once. The words are taken in sorted
order, and each goes on from the states of the prefix that it shares with the word before.
"""

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, pairwise
from operator import itemgetter
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.columns import null_to_empty
from fleetgauge.llm.documents import unique_column_name
from fleetgauge.llm.tasks import map_values

# SentencePiece writes spaces as U+2581, and scores an unknown character 10 below its worst piece.
_WORD_PATTERN = re.compile("▁*[^▁]*")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
_UNKNOWN_PENALTY = 10.0
# A batch ends at whichever of these it reaches first.
_BATCH_TEXTS = 100_000
_BATCH_WORDS = 8_000_000
_BATCH_DISTINCT_WORDS = 750_000
_PAIR_CACHE_SIZE = 1 << 18
# States are kept in a ring that is longer than any piece, so a word of any length needs no more memory.
_RING_BUFFER_SIZE = 1024
_OUTPUT_FIELDS = {
    "n_tokens": "long",
    "n_unigram_tokens": "long",
    "unigram_score": "double",
}


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Every row of ``docs`` with the token counts of its whole ``text`` under a SentencePiece model file.

    ``n_unigram_tokens`` and ``unigram_score`` describe the best-scoring segmentation. Among equal scores, the one
    whose last piece starts first wins at every position, as in the tokenizer. ``n_tokens`` is what the model's own
    tokenizer emits, without start and end marks; for a unigram model the two counts are the same. Models with
    user-defined symbols are not supported.

    The three columns replace any of the same name. Null and empty texts have 0 tokens. Unknown characters count one
    token per UTF-8 byte if the model falls back on bytes, else one per run. Repeated rows stay repeated, and nothing
    is shuffled. The file is read where the job is submitted.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def counts(texts: Iterator[str]) -> Iterator[tuple]:
        return _TokenCounter(model.value).counts(texts)

    schema = ", ".join(f"{field} {kind}" for field, kind in _OUTPUT_FIELDS.items())
    name = unique_column_name(docs, "_counts")
    counted = docs.withColumn(
        name, map_values(F.make_valid_utf8(null_to_empty("text")), counts, schema)
    )
    return counted.withColumns(
        {field: F.col(name)[field] for field in _OUTPUT_FIELDS}
    ).drop(name)


class _TokenCounter:
    """Counts for the texts of one task."""

    def __init__(self, model_bytes: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_bytes)
        ids = range(model.vocab_size())
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        self._scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(test(i) for test in special)
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, piece))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = any(map(model.is_byte, ids))
        self._by_word = "▁" in self._alphabet and not any(
            map(_CROSS_WORD_PATTERN.search, self._scores)
        )
        self._merges = _is_bpe(model)
        self._normalize = model.normalize
        self._history = lru_cache(_PAIR_CACHE_SIZE)(self._merge_steps)
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_to_themselves)

    def counts(self, texts: Iterator[str]) -> Iterator[tuple[int, int, float]]:
        while True:
            numbers, batch = self._next_batch(texts)
            if not batch:
                return
            words = sorted(numbers)
            solved = np.empty((len(words), len(_OUTPUT_FIELDS)))
            solved[[numbers[word] for word in words]] = np.fromiter(
                self._solve(words), (float, len(_OUTPUT_FIELDS))
            )
            for text in batch:
                tokens, unigram_tokens, score = solved[text].sum(axis=0).tolist()
                yield int(tokens), int(unigram_tokens), score

    def _next_batch(
        self, texts: Iterator[str]
    ) -> tuple[dict[str, int], list[np.ndarray]]:
        """A number for each distinct word, and the texts as arrays of those numbers."""
        numbers = defaultdict(count().__next__)
        batch = []
        held = 0
        for text in texts:
            normalized = self._normalize(text)
            words = _WORD_PATTERN.findall(normalized) if self._by_word else [normalized]
            batch.append(
                np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            )
            held += len(words)
            if (
                len(batch) == _BATCH_TEXTS
                or held >= _BATCH_WORDS
                or len(numbers) >= _BATCH_DISTINCT_WORDS
            ):
                break
        return numbers, batch

    def _solve(self, sorted_words: list[str]) -> Iterator[tuple[int, int, float]]:
        """Each word's counts and score.

        The state of a prefix is its best score, or for merging its last piece, then its number of tokens, and whether
        it ends outside a run of unknown characters. A segmentation is the result of merging exactly if each two
        neighbours in it merge to themselves.
        """
        best = [(0.0, 0, True)] * _RING_BUFFER_SIZE
        merged = [("", 0, True)] * _RING_BUFFER_SIZE
        stay_apart = self._stay_apart
        merges = self._merges
        previous = ""
        for word in sorted_words:
            shared = (
                len(commonprefix((previous, word)))
                if len(previous) < _RING_BUFFER_SIZE
                else 0
            )
            scored = shared
            resolved = shared if merges else len(word)
            top = 0.0
            previous = word
            for last, match in self._matches(word):
                if last < shared:
                    continue
                length, score, tokens, piece = match
                start = (last + 1 - length) % _RING_BUFFER_SIZE
                end = (last + 1) % _RING_BUFFER_SIZE
                total, so_far, closed = best[start]
                if last >= scored or total + score > top:
                    scored, top = last + 1, total + score
                    best[end] = top, so_far + (tokens or closed), tokens > 0
                if last >= resolved:
                    before, so_far, closed = merged[start]
                    if stay_apart(before, piece):
                        resolved, merged[end] = last + 1, (
                            piece,
                            so_far + (tokens or closed),
                            tokens > 0,
                        )
            total, on_best_path, _ = best[len(word) % _RING_BUFFER_SIZE]
            yield (
                merged[len(word) % _RING_BUFFER_SIZE][1] if merges else on_best_path
            ), on_best_path, total
            best[0], merged[0] = (0.0, 0, True), ("", 0, True)

    def _matches(self, word: str) -> Iterable[tuple[int, tuple]]:
        """``(last index, (length, score, tokens, piece))`` by last index, the longest match first.

        Without byte fallback an unknown character has 0 ``tokens``; it counts only where it begins a run.
        """
        known = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return known
        unknown = (
            (
                index,
                (1, self._unknown_score, len(char.encode()) * self._has_bytes, char),
            )
            for index, char in enumerate(word)
            if char not in self._alphabet
        )
        return heapq.merge(known, unknown, key=itemgetter(0))

    def _merge_to_themselves(self, left: str, right: str) -> bool:
        """Replay the merges inside both pieces in their order, and see that none across the border comes first."""
        if not left:
            return self._history(right)[-1][1] == right
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, before), (right_score, after, _) = next(left_steps), next(
            right_steps
        )
        while (
            not left_score < self._scores.get(before + after, -math.inf) >= right_score
        ):
            if left_score == right_score == -math.inf:
                return (before, after) == (left, right)
            if left_score >= right_score:
                left_score, _, before = next(left_steps)
            else:
                right_score, after, _ = next(right_steps)
        return False

    def _merge_steps(self, piece: str) -> list[tuple[float, str, str]]:
        """As a piece's characters merge, best and leftmost first: the next merge's score and the outer symbols."""
        symbols, steps = list(piece) or [""], []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            top = max(scores, default=-math.inf)
            steps.append((top, symbols[0], symbols[-1]))
            if top == -math.inf:
                return steps
            at = scores.index(top)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """The processor does not tell its model type, but only a unigram model can rank segmentations."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False
