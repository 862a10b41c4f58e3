"""Byte-level prediction by partial matching (PPM) with static counts.

Implements escape method C with exclusion (Moffat, 1990). A byte is coded in the longest context in which
it was observed, plus the cost of an escape from each longer known context. A context with d distinct
observed bytes has escape weight d, and bytes observed in a longer context are excluded from shorter ones.

A byte and its context are packed into one integer n-gram, with that byte lowest and the oldest byte highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jobtriage.llm.arrays import to_byte_buffers, concat_ranges

MAX_ORDER = 6

# Pads the context before the start of a text. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_GRAMS_AT_ONCE = 2 << 20


def iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in blocks of bounded size, with each text's offset in the block."""
    data, offsets = to_byte_buffers(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    # In the first n-grams of each text, replace bytes from the previous text with padding.
    prefix_lengths = np.minimum(np.diff(offsets), order)
    prefix_positions = concat_ranges(offsets[:-1], prefix_lengths)
    valid_bits = 8 * (prefix_positions - np.repeat(offsets[:-1], prefix_lengths) + 1)
    padding_ngram = int.from_bytes(bytes([_PADDING_BYTE] * (order + 1)), "big")
    padding_masks = (padding_ngram >> valid_bits) << valid_bits
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        stop = min(start + _GRAMS_AT_ONCE, len(data))
        ngrams = np.zeros(stop - start, np.int64)
        for byte_index in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + byte_index : stop + byte_index]
        in_block = slice(*np.searchsorted(prefix_positions, [start, stop]))
        ngrams[prefix_positions[in_block] - start] |= padding_masks[in_block]
        yield ngrams, np.clip(offsets, start, stop) - start


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def _search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in the sorted keys, and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes of a context tree at one depth."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: the number of distinct bytes, their total count plus the escape weight, and the total
    # count of the same bytes in the context that is one byte shorter.
    escapes: np.ndarray
    totals: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """One language's byte statistics for all contexts of up to `order` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            keys, key_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            contexts, context_indices = np.unique(keys >> 8, return_inverse=True)
            key_counts = np.bincount(key_indices, counts)
            escapes = np.bincount(context_indices)
            parent_counts = np.ones(len(keys))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(keys, depth))
                ]
            totals = np.bincount(context_indices, key_counts) + escapes
            excluded = np.bincount(context_indices, parent_counts)
            self._levels.append(
                _TreeLevel(keys, key_counts, contexts, escapes, totals, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Below order 0, the distribution is uniform."""
        probabilities = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_coded = np.zeros(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(~is_coded)
            keys = _last_bytes(ngrams[pending], depth + 1)
            context_indices, context_found = _search_sorted_keys(
                level.contexts, keys >> 8
            )
            pending = pending[context_found]
            context_indices = context_indices[context_found]
            ngram_indices, ngram_found = _search_sorted_keys(
                level.grams, keys[context_found]
            )
            weights = np.where(
                ngram_found, level.counts[ngram_indices], level.escapes[context_indices]
            )
            probabilities[pending] *= weights / (
                level.totals[context_indices] - excluded[pending]
            )
            excluded[pending], is_coded[pending] = (
                level.excluded[context_indices],
                ngram_found,
            )
        probabilities[~is_coded] /= 256 - excluded[~is_coded]
        return -np.log2(probabilities)
