"""Document-level statistics that distinguish prose from menus, symbol noise, all-caps text and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jobtriage.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    to_byte_buffers,
    lengths_to_parent_indices,
    split_words,
    sum_by_sequence,
)

_BYTE_CLASSES = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "clause_mark": b",;:",
    "emphasis": b"!?",
    "separator": b"|/\\-_=",
    "bracket": b"()[]{}<>",
    "quote": b"\"'`",
    "symbol": b"#$%&*+@^~",
    "non_ascii": range(0x80, 0x100),
}
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

STATISTICS = (
    "n_bytes",
    *(f"{name}_share" for name in (*_BYTE_CLASSES, "control")),
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "n_lines",
    "mean_line_bytes",
    "distinct_line_share",
    "top_line_share",
    "finished_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. All values are 0 for a null or empty text."""
    data, offsets = to_byte_buffers(texts)
    extractors = (_byte_statistics, _word_statistics, _line_statistics)
    return np.column_stack(
        [column for extractor in extractors for column in extractor(data, offsets)]
    )


def _means_by_sequence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sum_by_sequence(values, offsets) / np.maximum(np.diff(offsets), 1)


def _diversity_statistics(codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each text's ratio of distinct codes and the relative frequency of its most common code."""
    lengths = np.diff(offsets)
    packed_keys, counts = np.unique(
        (lengths_to_parent_indices(lengths) << 32) | codes, return_counts=True
    )
    max_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_counts, packed_keys >> 32, counts)
    n_distinct = np.bincount(packed_keys >> 32, minlength=len(lengths))
    return [n_distinct / np.maximum(lengths, 1), max_counts / np.maximum(lengths, 1)]


def _byte_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(lengths)) * n_classes, lengths)
    bin_indices += _CLASS_OF_BYTE.take(data)
    counts = np.bincount(bin_indices, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return [lengths, *(counts.T / np.maximum(lengths, 1))]


def _word_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words, text_bounds = split_words(data, offsets)
    word_bytes, word_offsets = to_byte_buffers(words)
    lengths = np.diff(word_offsets)
    first_bytes = word_bytes[word_offsets[:-1]]
    _, codes = dictionary_encode(words)
    repeats_previous = np.zeros(len(codes) + 1, bool)
    repeats_previous[1:-1] = codes[1:] == codes[:-1]
    repeats_previous[text_bounds] = False
    return [
        np.diff(text_bounds),
        _means_by_sequence(lengths, text_bounds),
        _means_by_sequence(lengths <= 3, text_bounds),
        _means_by_sequence(lengths > 20, text_bounds),
        _means_by_sequence(
            (first_bytes >= ord("A")) & (first_bytes <= ord("Z")), text_bounds
        ),
        *_diversity_statistics(codes, text_bounds),
        _means_by_sequence(repeats_previous[:-1], text_bounds),
    ]


def _line_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    text_bounds = np.searchsorted(line_offsets, offsets)
    _, codes = dictionary_encode(to_binary_array(data, line_offsets))
    last_byte_indices = line_offsets[1:] - 1
    last_byte_indices = np.maximum(
        last_byte_indices - (data[last_byte_indices] == ord("\n")), line_offsets[:-1]
    )
    return [
        np.diff(text_bounds),
        _means_by_sequence(np.diff(line_offsets), text_bounds),
        *_diversity_statistics(codes, text_bounds),
        _means_by_sequence(
            np.isin(data[last_byte_indices], list(b'.!?"')), text_bounds
        ),
    ]
