"""Word shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobtriage.llm.arrays import (
    dictionary_encode,
    to_byte_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_heads,
    splitmix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into the hashes."""
    words, word_offsets = split_words(*to_byte_buffers(pc.ascii_lower(texts)))
    dictionary, codes = dictionary_encode(words)
    unique_words = dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(dictionary)
        )[codes],
        word_offsets,
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words produces a single shingle,
    and a text with no words produces none.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingle_starts = concat_ranges(word_offsets[:-1], n_shingles)
    available_words = np.repeat(n_words, n_shingles)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_size):
        updated_hashes = splitmix64(hashes) + word_hashes.take(
            shingle_starts + position, mode="clip"
        )
        hashes = np.where(position < available_words, updated_hashes, hashes)

    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        hashes[start:stop].sort()
    is_first_occurrence = run_heads(hashes)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def compute_fast_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of `n_bins` values for each set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    Each pass hashes every element to a bin and a value. A bin keeps its minimum value, with earlier
    passes taking precedence. A set is complete once all its bins are filled, so a large set needs only
    one pass. After `n_bins` passes, each further pass assigns all elements to one fixed bin, so no bin
    stays empty. The fraction of matching bins obeys the same Chernoff bounds as independent MinHashes.
    """
    sketches = np.full((len(offsets) - 1, n_bins), EMPTY_BIN)
    set_sizes = np.diff(offsets)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = lengths_to_parent_indices(set_sizes) * n_bins
    for pass_index, salt in enumerate(
        splitmix64(np.arange(2 * n_bins, dtype=np.uint64))
    ):
        # The low 24 bits of a hash select the bin. The value is the other 40, prefixed with the pass index.
        hashes = splitmix64(elements ^ salt)
        bins = (
            (((hashes & 0xFFFFFF) * n_bins) >> 24).view(np.int64)
            if pass_index < n_bins
            else pass_index - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            row_offsets + bins,
            (hashes >> 24) | np.uint64(pass_index << 40),
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.any():
            break
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, set_sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` consecutive values together with its band index."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = splitmix64(keys) + sketches[:, row::rows_per_band]
    return keys.view(np.int64)
