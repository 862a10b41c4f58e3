"""Split test items into substrings (pieces) that are rare in ordinary text, and search texts for them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from jobtriage.llm.arrays import iter_bounded_slices, lengths_to_offsets, concat_ranges

# Rarity is estimated from the frequency of character n-grams of this length in the items themselves.
_NGRAM_CHARS = 5
# Maximum shift of a split point per sweep, in characters, and the number of sweeps.
_MAX_MOVE, _SWEEPS = 4, 8

# Longer pieces are looked up by prefix, which only adds false positives for verification to filter out.
_KEY_CHARS = 24
_GOES_ON, _ENDS = 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 1 << 18


class FlatTexts:
    """Concatenated texts, stored as a single string, a zero-padded code point array and per-text offsets."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.joined = "".join([*texts, "\0" * _KEY_CHARS])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        self.size = int(self.offsets[-1])

    def rows(self, starts: np.ndarray, ends: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the given code point spans as matrix rows, right-padded with `pad_value`."""
        positions = starts[:, None] + np.arange((ends - starts).max())
        return np.where(
            positions < ends[:, None],
            self.codes.take(positions, mode="clip"),
            np.uint32(pad_value),
        )

    def hashes(self, start: int, stop: int, width: int) -> np.ndarray:
        """Hash the `width` code points at each position in [`start`, `stop`). The high bits are the best mixed."""
        hashes = np.zeros(stop - start, np.uint64)
        for depth in range(width):
            _update_hashes(hashes, self.codes[start + depth : stop + depth])
        return hashes


def _update_hashes(hashes: np.ndarray, code_points: np.ndarray) -> None:
    hashes += code_points
    hashes *= _HASH_MULTIPLIER


def _hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def equal_split_offsets(items: FlatTexts, n_pieces: np.ndarray) -> np.ndarray:
    """Return the start offsets that split each item into equal-length pieces, followed by the final end offset."""
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    relative_offsets = (
        piece_indices
        * np.diff(items.offsets).repeat(n_pieces)
        // n_pieces.repeat(n_pieces)
    )
    return np.append(items.offsets[:-1].repeat(n_pieces) + relative_offsets, items.size)


def selective_split_offsets(items: FlatTexts, n_pieces: np.ndarray) -> np.ndarray:
    """Adjust `equal_split_offsets` to reduce chance matches. The split points do not affect which items are found.

    Piece probabilities come from a character-level Markov model of the items. Each sweep moves alternate
    split points to minimize the summed probability of the two adjacent pieces.
    """

    def count_ngrams(width: int) -> np.ndarray:
        slots = _hash_to_slots(
            items.hashes(0, items.size, width), items.size.bit_length()
        )
        return np.bincount(slots).astype(np.float32)[slots]

    def estimate_probability(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_bits = (
            ngram_bits[starts] * np.minimum(ends - starts, _NGRAM_CHARS) / _NGRAM_CHARS
        )
        return np.exp2(
            cumulative_bits[starts]
            - cumulative_bits[np.maximum(ends - _NGRAM_CHARS, starts)]
            - prefix_bits
        )

    offsets = equal_split_offsets(items, n_pieces)
    ngram_counts = count_ngrams(_NGRAM_CHARS)
    ngram_bits = np.log2(items.size / ngram_counts)
    cumulative_bits = np.log2(
        (count_ngrams(_NGRAM_CHARS - 1) + 2) / ngram_counts
    ).cumsum(dtype=np.float64)
    interior_indices = np.setdiff1d(
        np.arange(len(offsets)), lengths_to_offsets(n_pieces)
    )
    for sweep in range(_SWEEPS):
        for batch in np.array_split(
            interior_indices[interior_indices % 2 == sweep % 2],
            len(interior_indices) * _MAX_MOVE // _BATCH_SIZE + 1,
        ):
            prev_offsets = offsets[batch - 1, None]
            next_offsets = offsets[batch + 1, None]
            candidates = (
                offsets[batch, None] + np.arange(-_MAX_MOVE, _MAX_MOVE + 1)
            ).clip(prev_offsets + 1, next_offsets - 1)
            best = (
                estimate_probability(prev_offsets, candidates)
                + estimate_probability(candidates, next_offsets)
            ).argmin(axis=1)
            offsets[batch] = candidates[np.arange(len(batch)), best]
    return offsets


class PieceFinder:
    """Multi-pattern matcher that finds every occurrence of each piece, with occasional hash false positives.

    A lookup table flags the hashes of all piece prefixes. Matches are extended one character at a time,
    vectorized across all text positions, for as long as they match the prefix of some piece.
    """

    def __init__(self, items: FlatTexts, split_offsets: np.ndarray) -> None:
        lengths = np.minimum(np.diff(split_offsets), _KEY_CHARS)
        self._shortest = int(lengths.min(initial=_KEY_CHARS))
        self._bits = max(int((lengths - self._shortest + 1).sum()).bit_length() + 3, 20)
        self._marks = np.zeros(1 << self._bits, np.uint8)
        keys = np.zeros(len(lengths), np.uint64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            _update_hashes(
                hashes := keys[active], items.codes[split_offsets[active] + depth]
            )
            keys[active] = hashes
            if depth + 1 >= self._shortest:
                self._marks[
                    _hash_to_slots(hashes[lengths[active] > depth + 1], self._bits)
                ] |= _GOES_ON
        self._marks[_hash_to_slots(keys, self._bits)] |= _ENDS
        self._pieces = np.argsort(keys)
        self._keys, self._firsts, self._counts = np.unique(
            keys[self._pieces], return_index=True, return_counts=True
        )

    def hits(self, texts: FlatTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size batches of text positions and the indices of the pieces that start there."""
        for start in range(0, texts.size if len(self._keys) else 0, _BATCH_SIZE):
            positions, hashes = self._marked(
                texts, start, min(start + _BATCH_SIZE, texts.size)
            )
            key_indices = np.searchsorted(self._keys, hashes).clip(
                max=len(self._keys) - 1
            )
            counts = self._counts[key_indices] * (self._keys[key_indices] == hashes)
            for batch in iter_bounded_slices(counts, _BATCH_SIZE):
                yield positions[batch].repeat(counts[batch]), self._pieces[
                    concat_ranges(self._firsts[key_indices[batch]], counts[batch])
                ]

    def _marked(
        self, texts: FlatTexts, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start positions and hashes of substrings that the lookup table flags as complete pieces."""
        positions = np.arange(start, stop)
        hashes = texts.hashes(start, stop, self._shortest)
        matches = []
        for depth in range(self._shortest, _KEY_CHARS + 1):
            flags = self._marks[_hash_to_slots(hashes, self._bits)]
            complete = np.flatnonzero(flags >= _ENDS)
            active = np.flatnonzero((flags & _GOES_ON).view(bool))
            matches.append((positions[complete], hashes[complete]))
            positions = positions[active]
            hashes = hashes[active]
            _update_hashes(hashes, texts.codes[depth:][positions])
        return tuple(map(np.concatenate, zip(*matches)))
