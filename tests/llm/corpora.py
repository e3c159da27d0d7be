"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Covers null and duplicate ids, a duplicate row, null/empty/blank text, unusual whitespace and a null source.
EDGE_CASE_ROWS = [
    (None, "a text without an id", "odd"),
    (None, "another one without an id at all", None),
    (9001, None, "odd"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "odd"),
    (9004, "the very same row twice", "odd"),
    (9004, "the very same row twice", "odd"),
    (9004, "the same id with Other Words", "odd"),
    (9005, "ÉCOLE école x y \x00 \U0001f600 ▁ <|endoftext|>", "odd"),
    (None, None, None),
]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 12) -> str:
    words = [
        rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else _generate_word(rng)
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns, plus one that needs quoting."""
    return docs.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in ("key", "row", "count", "col", "a.b", *names)
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
