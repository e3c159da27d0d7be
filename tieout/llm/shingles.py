"""Compute word shingles for a batch of texts, and count overlaps by multiplying blocks of their incidence matrix."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import (
    TokenizedTexts,
    byte_lengths,
    chunk_by_size,
    hash_strings,
    concat_ranges,
    find_run_starts,
    factorize_columns,
)

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Accumulating one pair of sparse entries costs about as much as this many multiplications in a dense product.
_DENSE_SPEED_UP = 300
_CELLS_PER_CHUNK = 1 << 21


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle fingerprints, sorted so that longer (and so rarer) shingles come first.

    A fingerprint is a negative integer that packs the shingle's length in bytes with 56 bits of its hash.
    """
    words, shingle_counts = _tokenize_and_count_shingles(texts, shingle_size)
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    word_lengths = np.append(byte_lengths(words.vocabulary), 0)
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    lengths = 0
    for codes in words.windows(shingle_size, shingle_counts):
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ word_hashes[codes]
        ) * _HASH_MULTIPLIER
        lengths += word_lengths[codes]
    fingerprints = -(
        (np.minimum(lengths, 127) << 56) | (hashes >> np.uint64(8)).astype(np.int64)
    )
    return [
        _distinct(fingerprints[start:end])
        for start, end in pairwise([0, *np.cumsum(shingle_counts)])
    ]


def count_shared_shingles(
    texts: pa.Array, shingle_size: int, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size, and the intersection size for each pair of ``left`` and ``right`` texts.

    Shingles are compared by their words rather than by hash, so the counts are exact.
    """
    words, shingle_counts = _tokenize_and_count_shingles(texts, shingle_size)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    columns, rows = np.divmod(
        _distinct(
            factorize_columns(words.windows(shingle_size, shingle_counts)) * len(texts)
            + text_ids
        ),
        len(texts),
    )
    is_shared = np.bincount(columns)[columns] > 1

    def get_entries(side: slice) -> tuple[np.ndarray, np.ndarray]:
        mask = is_shared & (side.start <= rows) & (rows < side.stop)
        return rows[mask] - side.start, columns[mask]

    shape = (left.stop - left.start, right.stop - right.start)
    return np.bincount(rows, minlength=len(texts)), _multiply_binary_matrices(
        get_entries(left), get_entries(right), shape, len(columns)
    )


def _tokenize_and_count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words and each text's shingle count.

    A text with at least one word but fewer than ``shingle_size`` counts as a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    return words, np.maximum(words.counts - shingle_size + 1, words.counts > 0)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def _multiply_binary_matrices(
    left: tuple, right: tuple, shape: tuple[int, int], n_columns: int
) -> np.ndarray:
    """Compute ``left @ right.T`` for binary matrices in COO format (row and column indices), sorted by column.

    Sparse columns add one to the product for each pair of entries. Dense columns, such as those from a group of
    near-duplicates, are multiplied as dense blocks instead.
    """
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    left_counts, right_counts = (
        np.bincount(columns, minlength=n_columns) for _, columns in (left, right)
    )
    is_dense = left_counts * right_counts * _DENSE_SPEED_UP > shape[0] * shape[1]
    product = np.zeros(shape, np.int64)

    match_counts = (right_counts * ~is_dense)[left_columns]
    match_starts = (np.cumsum(right_counts) - right_counts)[left_columns]
    for chunk in chunk_by_size(match_counts, _CELLS_PER_CHUNK):
        flat_indices = np.repeat(left_rows[chunk] * shape[1], match_counts[chunk])
        flat_indices += right_rows[
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]
        product += np.bincount(flat_indices, minlength=product.size).reshape(shape)

    dense_columns = np.flatnonzero(is_dense)
    dense_positions = np.cumsum(is_dense) - 1
    block_width = max(1, _CELLS_PER_CHUNK // max(shape))
    for start in range(0, len(dense_columns), block_width):
        block_columns = dense_columns[start : start + block_width]
        blocks = [
            np.zeros((n_rows, len(block_columns)), np.float32) for n_rows in shape
        ]
        for block, (rows, columns) in zip(blocks, (left, right)):
            indices = np.arange(
                *np.searchsorted(columns, [block_columns[0], block_columns[-1] + 1])
            )
            indices = indices[is_dense[columns[indices]]]
            block[rows[indices], dense_positions[columns[indices]] - start] = 1
        product += (blocks[0] @ blocks[1].T).astype(np.int64)
    return product
