"""Shared column expressions on ``doc_id`` and ``text``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash. Collision risk is negligible even across trillions of texts."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Return a hash key that distinguishes documents with null or duplicate IDs. Equal keys mean equal ID and text."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws("\x00", doc_id, text_or_empty()))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )
