"""Approximate substring matching of test items within a maximum edit distance, with no false negatives.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece unchanged.
Each piece match is verified hierarchically (Navarro and Baeza-Yates, 1999) against spans of 2, 4, 8 and
more consecutive pieces, allowing n - 1 edits for n pieces. If a span matches within its limit, so does one
of its halves, so no match is lost, while a false positive is rejected by the first short comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from jobtriage.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_heads,
)
from jobtriage.llm.item_pieces import FlatTexts, PieceFinder, selective_split_offsets

_WORD_BITS = 64
_COMPARISON_BATCH_SIZE = 4096
# Sentinels outside the Unicode range, used to pad patterns and text windows respectively.
_NO_PATTERN, _NO_TEXT = 0x200000, 0x200001


def normalize(text: str) -> str:
    """Lowercase the text and collapse whitespace to single spaces between words."""
    return " ".join(text.lower().split())


@lru_cache(maxsize=20_000)
def _build_position_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | (1 << position)
    return masks


# Cached because periodic text, such as a long separator line, repeats the same comparison at every position.
@lru_cache(maxsize=2048)
def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text (Myers, 1999).

    Each column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    if pattern in text:
        return 0
    get_mask = _build_position_masks(pattern).get
    last_row_bit = 1 << (len(pattern) - 1)
    full_mask = vert_pos = 2 * last_row_bit - 1
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        matches = get_mask(character, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def substring_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute `substring_distance` vectorized over rows of code points, for patterns of up to 64 characters."""
    last_row = (lengths - 1).astype(np.uint64)
    one = np.uint64(1)
    vert_pos = np.full(len(lengths), ~np.uint64(0))
    vert_neg = np.zeros(len(lengths), np.uint64)
    distances = lengths.astype(np.uint64)
    min_distances = lengths.astype(np.uint64)
    is_equal = np.zeros((len(lengths), _WORD_BITS), bool)
    for characters in windows.T:
        np.equal(patterns, characters[:, None], out=is_equal[:, : patterns.shape[1]])
        matches = np.packbits(is_equal, bitorder="little").view("<u8")
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances += (horiz_pos >> last_row) & one
        distances -= (horiz_neg >> last_row) & one
        np.minimum(min_distances, distances, out=min_distances)
        horiz_pos <<= one
        vert_pos = (horiz_neg << one) | ~(diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
    return min_distances


class ItemMatcher:
    """Searches for normalized, non-empty items, allowing edits of up to `max_edit_percent` of each item's length."""

    def __init__(self, items: Sequence[str], max_edit_percent: int) -> None:
        self._items = FlatTexts(items)
        n_pieces = np.diff(self._items.offsets) * max_edit_percent // 100 + 1
        self._first_pieces = lengths_to_offsets(n_pieces)
        self._item_of = lengths_to_parent_indices(n_pieces)
        self._cuts = selective_split_offsets(self._items, n_pieces)
        self._finder = PieceFinder(self._items, self._cuts)

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return, for each normalized text, a mapping from matched item index to minimum edit distance."""
        flat_texts = FlatTexts(texts)
        matches = [{} for _ in texts]
        for positions, pieces in self._finder.hits(flat_texts):
            text_ids = np.searchsorted(flat_texts.offsets, positions, "right") - 1
            for text_id, item, distance in self._verified(
                flat_texts, text_ids, pieces, positions - self._cuts[pieces]
            ):
                matches[text_id][item] = min(
                    distance, matches[text_id].get(item, distance)
                )
        return matches

    def _verified(
        self,
        texts: FlatTexts,
        text_ids: np.ndarray,
        pieces: np.ndarray,
        shifts: np.ndarray,
    ) -> Iterator[list[int]]:
        """Yield the text index, item index and distance of verified matches. `shifts` map item to text offsets."""
        span = 2
        while len(pieces):
            items = self._item_of[pieces]
            item_starts = self._first_pieces[items]
            item_ends = self._first_pieces[items + 1]
            span_starts = pieces - (pieces - item_starts) % span
            span_ends = np.minimum(span_starts + span, item_ends)
            starts = self._cuts[span_starts]
            ends = self._cuts[span_ends]
            max_edits = span_ends - span_starts - 1
            window_bounds = np.stack(
                [starts + shifts - max_edits, ends + shifts + max_edits]
            )
            window_bounds = window_bounds.clip(
                texts.offsets[text_ids], texts.offsets[text_ids + 1]
            )
            distances = self._distances(starts, ends, texts, *window_bounds)

            is_match = distances <= max_edits
            is_full_item = item_ends - item_starts <= span
            yield from _deduplicate_sorted(
                np.stack([text_ids, items, distances])[:, is_match & is_full_item]
            ).T.tolist()
            text_ids, pieces, shifts = _deduplicate_sorted(
                np.stack([text_ids, span_starts, shifts])[:, is_match & ~is_full_item]
            )
            span *= 2

    def _distances(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        texts: FlatTexts,
        window_starts: np.ndarray,
        window_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the substring edit distance between each item span and its text window."""
        lengths = ends - starts
        distances = np.empty(len(lengths), np.int64)
        by_length = np.argsort(lengths)
        short_rows, long_rows = np.split(
            by_length, [np.count_nonzero(lengths <= _WORD_BITS)]
        )
        for batch_start in range(0, len(short_rows), _COMPARISON_BATCH_SIZE):
            batch = short_rows[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
            patterns = self._items.rows(starts[batch], ends[batch], _NO_PATTERN)
            windows = texts.rows(window_starts[batch], window_ends[batch], _NO_TEXT)
            distances[batch] = substring_distances(patterns, lengths[batch], windows)
        for row, (start, end, window_start, window_end) in zip(
            long_rows,
            np.stack([starts, ends, window_starts, window_ends]).T[long_rows].tolist(),
        ):
            distances[row] = substring_distance(
                self._items.joined[start:end], texts.joined[window_start:window_end]
            )
        return distances


def _deduplicate_sorted(columns: np.ndarray) -> np.ndarray:
    columns = columns[:, np.lexsort(columns)]
    return columns[:, np.logical_or.reduce(list(map(run_heads, columns)))]
