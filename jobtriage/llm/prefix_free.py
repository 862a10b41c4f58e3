"""Suffix sorting of repetitive text using prefix-free parsing (Boucher et al., 2019).

A trigger is a short byte window whose rolling hash is divisible by a modulus. A phrase spans from one
trigger to the end of the next. The distinct phrases form the dictionary, and their sequence forms the
parse. No phrase suffix longer than a trigger is a prefix of another, so text suffixes are ordered by
their phrase suffixes, with ties broken by the parse suffixes that follow. Only the dictionary and the
parse are suffix-sorted, and both are small for repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtriage.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_heads,
    splitmix64,
)

_HASH_MULTIPLIERS = splitmix64(np.arange(64, dtype=np.uint64)) | np.uint64(3)
_COMPARISON_BATCH_BYTES = 2 << 20


def doubling_steps(target: int, width: int = 1) -> Iterator[int]:
    """Yield the increments that grow `width` to `target`, at most doubling it each time."""
    while width < target:
        step = min(width, target - width)
        yield step
        width += step


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every full sliding window of `width` bytes."""
    hashes = data.astype(np.uint64)
    for step, multiplier in zip(doubling_steps(width), _HASH_MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return splitmix64(hashes)


class PrefixFreeIndex:
    """Index for sorting suffixes by their first `depth` bytes. Queried suffixes must be at least that long."""

    def __init__(
        self, data: np.ndarray, depth: int, trigger_bytes: int = 6, modulus: int = 32
    ) -> None:
        self._depth = depth
        self._overlap = overlap = min(trigger_bytes, depth - 1)
        is_boundary = rolling_hashes(data, overlap) % np.uint64(modulus) == 0
        is_boundary[[0, -1]] = True
        self._borders = np.flatnonzero(is_boundary)
        starts = self._borders[:-1]
        lengths = np.diff(self._borders) + overlap
        dictionary, parse = dictionary_encode(
            to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        )

        phrase_bytes, phrase_offsets = to_byte_buffers(dictionary)
        self._entry_of_phrase = phrase_offsets[parse]
        self._dictionary_ranks = _dictionary_ranks(phrase_bytes, phrase_offsets, depth)

        # The parse ends with an empty suffix, which sorts first.
        symbols = np.append(self._dictionary_ranks[self._entry_of_phrase] + 1, 0)
        parse_order = np.argsort(
            _compute_suffix_ranks(symbols, np.arange(len(symbols), 0, -1), 1, depth)
        )
        self._parse_ranks = np.argsort(parse_order)
        self._shared_bytes = _build_sparse_table(
            _compute_lcp_array(data, self._borders[parse_order], depth)
        )

    def sort(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in suffix order, and whether each shares a `depth`-byte prefix with the next."""
        phrases = np.searchsorted(self._borders, positions, "right") - 1
        dict_ranks = self._dictionary_ranks[
            self._entry_of_phrase[phrases] + positions - self._borders[phrases]
        ]
        keys = (dict_ranks << 32) | self._parse_ranks[phrases + 1]
        order = np.argsort(keys)
        dict_ranks, parse_ranks = np.divmod(keys[order], 1 << 32)

        # Suffixes equal up to the end of their phrases must also share this many bytes from the next trigger.
        required_lcp = self._depth - (self._borders[phrases + 1] - positions)[order]
        matches_next = dict_ranks[1:] == dict_ranks[:-1]
        unresolved_pairs = np.flatnonzero(
            matches_next & (required_lcp[1:] > self._overlap)
        )
        lcp = self._shared_between(
            parse_ranks[unresolved_pairs], parse_ranks[unresolved_pairs + 1]
        )
        matches_next[unresolved_pairs] = lcp >= required_lcp[unresolved_pairs]
        return positions[order], matches_next

    def _shared_between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the LCP in bytes of the parse suffixes at two ranks, using a range minimum query."""
        level = np.log2(high - low).astype(np.int64)
        return np.minimum(
            self._shared_bytes[level, low], self._shared_bytes[level, high - 2**level]
        )


def _dictionary_ranks(
    phrase_bytes: np.ndarray, phrase_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank every phrase suffix. The initial sort key packs the leading bytes and their count."""
    suffix_lengths = np.repeat(phrase_offsets[1:], np.diff(phrase_offsets)) - np.arange(
        len(phrase_bytes)
    )
    width = min(7, depth)
    padded = np.pad(phrase_bytes, (0, width))
    keys = np.zeros(len(phrase_bytes), np.int64)
    for offset in range(width):
        keys <<= 8
        keys |= padded[offset : offset + len(phrase_bytes)]
    prefix_lengths = np.minimum(suffix_lengths, width)
    bits_past_phrase = 8 * (width - prefix_lengths)
    keys = (keys >> bits_past_phrase) << bits_past_phrase
    return _compute_suffix_ranks(
        (keys << 3) | prefix_lengths, suffix_lengths, width, depth
    )


def _compute_suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, width: int, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array up to `depth` symbols by prefix doubling.

    `keys` order the suffixes by their first `width` symbols. Equal suffixes share their lowest rank.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_heads(keys[order])
        # Each rank increases by the number of suffixes in its old group that now sort before it.
        old_ranks = ranks[tied]
        indices = np.arange(len(tied))
        rank_deltas = np.maximum.accumulate(
            indices * is_group_start
        ) - np.maximum.accumulate(indices * run_heads(old_ranks))
        ranks[tied] = old_ranks + rank_deltas
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (suffix_lengths[tied] >= width)]
        if width == depth or not len(tied):
            return ranks
        step = min(width, depth - width)
        next_ranks = np.where(
            suffix_lengths[tied] > step, ranks.take(tied + step, mode="clip") + 1, 0
        )
        keys = (ranks[tied] << 32) | next_ranks
        width += step


def _compute_lcp_array(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with the next, capped at `depth`."""
    windows = sliding_window_view(np.pad(data, (0, depth)), depth)
    lengths = np.minimum(len(data) - np.maximum(positions[:-1], positions[1:]), depth)
    batch_size = _COMPARISON_BATCH_BYTES // depth + 1
    for start in range(0, len(lengths), batch_size):
        prefixes = windows[positions[start : start + batch_size + 1]]
        mismatches = prefixes[1:] != prefixes[:-1]
        batch_lengths = lengths[start : start + batch_size]
        np.minimum(
            batch_lengths,
            mismatches.argmax(axis=1),
            out=batch_lengths,
            where=mismatches.any(axis=1),
        )
    return lengths.astype(np.min_scalar_type(depth))


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table, where row k holds the minimum of the 2 ** k values from each position."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
