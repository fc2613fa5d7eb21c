"""The blended-spectrum presence kernel between texts and a fixed set of landmark texts, computed within one task.

A text's spectrum is the set of its character n-grams of every length up to ``max_order``. The kernel of two texts is
the number of n-grams present in both, divided by the geometric mean of the sizes of their spectra.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

_SLOT_BITS = 22
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 18
_BATCH_TEXTS = 64
_BATCH_GRAMS = 1 << 18
_COLUMN_BATCH_SIZE = 1 << 14


def spectrum(text: str, max_order: int) -> np.ndarray:
    """Return the sorted n-gram hash slots of the full text, lowercased and padded with a space at each end."""
    padded = f" {text.lower()} "
    slots = np.empty(0, np.uint32)
    for start in range(0, len(padded), _CHARS_AT_ONCE):
        chunk = padded[start : start + _CHARS_AT_ONCE + max_order - 1]
        chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        slot_arrays = [slots]
        hashes = np.ones(len(chars) + 1, np.uint32)
        for order in range(min(max_order, len(chars))):
            hashes = (hashes[:-1] + chars[order:]) * _ODD_MULTIPLIER
            slot_arrays.append(hashes >> np.uint32(32 - _SLOT_BITS))
        slots = np.sort(np.concatenate(slot_arrays))
        slots = slots[np.append(True, slots[1:] != slots[:-1])]
    return slots


def union(spectra: Iterable[np.ndarray]) -> np.ndarray:
    present = np.zeros(1 << _SLOT_BITS, bool)
    for slots in spectra:
        present[slots] = True
    return np.flatnonzero(present).astype(np.uint32)


def iter_batches(
    items: Iterable, count_ngrams: Callable[[object], int] = len
) -> Iterator[list]:
    """Yield consecutive batches of ``items``, limited by text and n-gram count to fit one matrix product."""
    batch, ngram_count = [], 0
    for item in items:
        if len(batch) == _BATCH_TEXTS or (
            batch and ngram_count + count_ngrams(item) > _BATCH_GRAMS
        ):
            yield batch
            batch, ngram_count = [], 0
        batch.append(item)
        ngram_count += count_ngrams(item)
    if batch:
        yield batch


class Vocabulary:
    """Maps landmark n-grams to 0-based ids. Out-of-vocabulary n-grams never count as matches in the kernel."""

    def __init__(self, slots: np.ndarray) -> None:
        self._size = len(slots)
        self._numbers = np.full(1 << _SLOT_BITS, self._size, np.int32)
        self._numbers[slots] = np.arange(self._size)

    def numbers(self, slots: np.ndarray) -> np.ndarray:
        return self._numbers[slots]

    def product(
        self,
        spectra: Sequence[np.ndarray],
        get_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the texts' normalized presence matrix by the matrix whose rows come from ``get_rows(ngram_ids)``.

        Only the columns for n-grams that occur in this batch are materialized.
        """
        sizes = np.array([len(slots) for slots in spectra])
        ngram_ids = self.numbers(np.concatenate(spectra))
        in_batch = np.zeros(self._size + 1, bool)
        in_batch[ngram_ids] = True
        active_ids = np.flatnonzero(in_batch[:-1])
        presence = np.zeros((len(spectra), len(active_ids) + 1), np.float32)
        presence[
            np.repeat(np.arange(len(spectra)), sizes),
            (np.cumsum(in_batch) - 1)[ngram_ids],
        ] = 1
        vocab_presence = presence[:, :-1]
        column_slices = [
            slice(start, start + _COLUMN_BATCH_SIZE)
            for start in range(0, len(active_ids) or 1, _COLUMN_BATCH_SIZE)
        ]
        return (
            sum(
                vocab_presence[:, cols] @ get_rows(active_ids[cols])
                for cols in column_slices
            )
            / np.sqrt(np.maximum(sizes, 1))[:, None]
        )
