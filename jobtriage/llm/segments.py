"""Segment-level tokenization with caching to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from jobtriage.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
)

# Larger slices contain more repeated words, and lookups use little memory per input byte.
TOKENIZER_SLICE_BYTES = 2 << 20

MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_SEGMENT_BYTES = 32


class SegmentCache:
    """Cache of token ids for recently seen segments, cleared when full to bound memory usage.

    `encode` returns the token ids of each segment, packed into bytes as native-endian 32-bit integers.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        capacity: int = MAX_CACHE_ENTRIES,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def tokenize(
        self, data: np.ndarray, offsets: np.ndarray, split_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated UTF-8 texts and return the token ids and each text's offset into them.

        Tokens never cross `split_positions` or text boundaries.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_positions] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments, codes = dictionary_encode(to_binary_array(data, boundaries))
        encoded = self._look_up(segments.to_numpy(zero_copy_only=False).tolist())

        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        token_ids = np.frombuffer(b"".join(encoded), np.int32)
        token_indices = concat_ranges(
            lengths_to_offsets(token_counts)[codes], token_counts[codes]
        )
        return (
            token_ids[token_indices],
            lengths_to_offsets(token_counts[codes])[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            self._known.clear()
        encoded = list(map(self._known.get, segments))
        cache_misses = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        for index, token_ids in zip(
            cache_misses, self._encode([segments[i].decode() for i in cache_misses])
        ):
            encoded[index] = token_ids
            if len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES:
                self._known[segments[index]] = token_ids
        return encoded
