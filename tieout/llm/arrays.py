"""Arrow and NumPy helpers for processing text on executors in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.llm.columns import text_or_empty

CHUNK_BYTES = 4 << 20

# Fixed overhead added to each text's length, so chunks of very short texts also have a bounded row count.
_BYTES_PER_TEXT = 1024


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column one chunk at a time, using an Arrow UDF. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text_or_empty(column))


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes, without splitting any text."""
    return chunk_by_size(byte_lengths(texts) + _BYTES_PER_TEXT, limit)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit`` plus the size of one element."""
    return iter_runs(np.cumsum(sizes) // limit)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(values).tolist(), len(values)])
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def factorize_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign a dense integer ID to each distinct combination of values. Columns must hold small integer codes."""
    ids = np.zeros(1, np.int64)
    for column in columns:
        ids = pd.factorize(ids * (int(column.max(initial=0)) + 1) + column)[0]
    return ids


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace and dictionary-encoded.

    ``vocabulary`` holds the distinct words. For each word occurrence, in order, ``codes`` holds its vocabulary
    index and ``owners`` holds the index of its text. ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary.cast(pa.string())
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners, word_values[self.codes], len(self.counts)
        ).astype(word_values.dtype)

    def window_starts(self, window_counts: np.ndarray) -> np.ndarray:
        """Return the offsets in ``codes`` of the first ``window_counts`` words of each text."""
        return concat_ranges(np.cumsum(self.counts) - self.counts, window_counts)

    def windows(self, width: int, window_counts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the codes at each of ``width`` offsets, for the first ``window_counts`` sliding windows of each text.

        Offsets past the end of a text are padded with the code ``len(vocabulary)``.
        """
        starts = self.window_starts(window_counts)
        text_lengths = np.repeat(self.counts, window_counts)
        for offset in range(width):
            yield np.where(
                offset < text_lengths,
                self.codes.take(starts + offset, mode="clip"),
                len(self.vocabulary),
            )
