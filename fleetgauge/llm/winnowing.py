"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) as column expressions over arrays of words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.columns import indices, let

# Appending to an array copies it, so the rolling hash is computed in short, independent runs.
_HASH_RUN_LENGTH = 16
_POSITION_MASK = 2**31 - 1


def winnow(words: Column, k: Column | int, window_size: Column | int) -> Column:
    """Return the ``(position, hash)`` fingerprints of the ``k``-grams of ``words``, ordered by zero-based position.

    Each window of ``window_size`` consecutive k-grams selects its minimum hash, taking the rightmost on a tie.
    Selection depends only on the window, so two texts that share ``k + window_size - 1`` consecutive words select the
    same k-gram from that span. Fewer than ``k`` words form a single k-gram, fewer than ``window_size`` k-grams form a
    single window, and empty input produces an empty array.
    """
    return let(
        rolling_hashes(words, k),
        lambda hashes: _window_minima(hashes, F.lit(window_size)),
    )


def rolling_hashes(words: Column, k: Column | int) -> Column:
    """Return the cyclic polynomial hash of each ``k``-gram, updated incrementally from the previous hash."""
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return let(
        word_hashes,
        lambda hashes: let(
            _clamp_width(F.lit(k), hashes), lambda width: _roll_hashes(hashes, width)
        ),
    )


def _clamp_width(width: Column, values: Column) -> Column:
    return F.greatest(F.least(width, F.size(values)), F.lit(1))


def _roll_hashes(word_hashes: Column, k: Column) -> Column:
    num_kgrams = F.size(word_hashes) - k + 1

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return _rotate_left(acc, F.lit(1)).bitwiseXOR(word_hash)

    def compute_run_hashes(start: Column) -> Column:
        def append_next_hash(hashes: Column, offset: Column) -> Column:
            outgoing = word_hashes[start + offset]
            incoming = word_hashes[start + offset + k]
            return F.array_append(
                hashes,
                update_hash(hashes[offset], incoming).bitwiseXOR(
                    _rotate_left(outgoing, k)
                ),
            )

        initial_hash = F.aggregate(
            F.slice(word_hashes, start + 1, k), F.lit(0).cast("long"), update_hash
        )
        return F.aggregate(
            indices(F.least(num_kgrams - start, F.lit(_HASH_RUN_LENGTH)) - 1),
            F.array(initial_hash),
            append_next_hash,
        )

    run_starts = F.transform(
        indices(F.ceil(num_kgrams / _HASH_RUN_LENGTH)),
        lambda index: index * _HASH_RUN_LENGTH,
    )
    return F.flatten(F.transform(run_starts, compute_run_hashes))


def _rotate_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits).bitwiseOR(
        F.call_function("shiftrightunsigned", value, 64 - bits)
    )


def _window_minima(hashes: Column, window_size: Column) -> Column:
    """Select each window's minimum hash by its upper 33 bits. The inverted position in the lower bits breaks ties."""

    def encode_sort_key(hash_value: Column, position: Column) -> Column:
        return hash_value.bitwiseOR(_POSITION_MASK) - position

    def find_minima(sort_keys: Column) -> Column:
        starts = indices(F.size(sort_keys) - _clamp_width(window_size, sort_keys) + 1)
        return F.array_distinct(
            F.transform(
                starts,
                lambda start: F.array_min(F.slice(sort_keys, start + 1, window_size)),
            )
        )

    def to_fingerprint(sort_key: Column) -> Column:
        position = (_POSITION_MASK - sort_key.bitwiseAND(_POSITION_MASK)).cast("int")
        return F.struct(position.alias("position"), hashes[position].alias("hash"))

    return F.transform(
        let(F.transform(hashes, encode_sort_key), find_minima), to_fingerprint
    )
