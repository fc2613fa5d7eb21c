"""Shingling, MinHash signatures and Bayesian candidate pruning for the documents within a single task."""

import string
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII bytes with a space.
_WORD_BYTES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
# Signatures store only the low bits of each minimum. Collisions are rare and can only delay pruning a pair.
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashSimilarity:
    """Similarity threshold and MinHash LSH parameters for finding matching texts.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. They become a candidate pair if they agree on any of ``bands`` bands of ``band_rows`` MinHash
    values. Their signatures are then compared ``step`` values at a time, and the pair is pruned once the posterior
    probability of a match falls below ``tolerance``. With the defaults, the false negative rate is below 1 in 40,000
    at exactly the threshold and below 1 in 50 million at 0.85. A lower threshold needs fewer rows per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_rows, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and step must be positive"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = text.translate(_WORD_BYTES).split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _ODD_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of a non-empty shingle set under each of the ``hashes`` permutations."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = [
            (self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            )
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        ]
        return np.min(minima, axis=0).astype(SIGNATURE_TYPE)

    def survivors(
        self, signatures: np.ndarray, pivot: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` (row indices into ``signatures``) that may match row ``pivot`` after pruning."""
        match_counts = np.zeros(len(candidates), np.int64)
        for start, stop, min_matches in self.steps:
            match_counts += (
                signatures[candidates, start:stop] == signatures[pivot, start:stop]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            if not len(candidates):
                break
        return candidates

    @cached_property
    def steps(self) -> list[tuple[int, int, int]]:
        """The signature range of each pruning step and the cumulative match count a pair needs to pass it."""
        stops = [*range(self.step, self.hashes, self.step), self.hashes]
        return [
            (
                start,
                stop,
                min(
                    sum(
                        posterior < self.tolerance
                        for posterior in self.posteriors(stop)
                    ),
                    stop,
                ),
            )
            for start, stop in zip([0, *stops], stops)
        ]

    def posteriors(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible match count, from 0 to ``num_compared``.

        A uniform prior gives a Beta posterior, whose upper tail is a binomial sum (Satuluri and Parthasarathy,
        "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
        """
        trials, p = num_compared + 1, self.threshold
        return list(
            accumulate(
                comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(trials)
            )
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_multipliers = [
            xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(self.hashes)
        ]
        return np.array(odd_multipliers, np.uint32)[:, None]
