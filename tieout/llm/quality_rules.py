"""Rule-based quality filtering: remove per-host boilerplate lines and reject documents with too little content.

Boilerplate such as menus, disclaimers and pasted passages recurs across a site. Each line is normalised and hashed,
and Spark counts the distinct documents that contain it within each host. This shuffles only hashes, not text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import TokenizedTexts, map_texts, factorize_columns
from tieout.llm.columns import WORD_PATTERN, row_key, text_or_empty
from tieout.llm.tables import lookup_join, read_corpus, skew_join
from tieout.workspace import stage, stage_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 10,
    max_share: float = 0.1,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Add the ``add_text_statistics`` columns, ``clean_text`` and ``kept``, overwriting columns of the same name.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in at least three
    that make up more than ``max_share`` of the host. Matching ignores case and spacing. Documents with identical
    text count once, so exact duplicates are left to deduplication instead of having all their lines removed.
    ``n_removed_lines`` and ``n_removed_words`` count what was removed. A document is kept if it passes the base
    rules and loses at most ``max_removed_share`` of its words.

    A null text is treated as empty and fails. A null host is treated as its own group. Blank lines are never
    removed. Rows with null or duplicate ids are each evaluated on their own text and host.
    """
    join_key = F.concat(
        row_key(),
        F.coalesce(
            F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit("")
        ).cast("binary"),
    )
    boilerplate = stage_result(
        docs.sparkSession,
        lambda: _find_boilerplate_lines(
            docs, join_key, host_col, max_documents, max_share
        ),
    )
    # Join the line numbers as clean_text, which is overwritten below anyway, to avoid clobbering another column.
    joined = lookup_join(
        add_text_statistics(docs),
        join_key,
        boilerplate.withColumnRenamed("numbers", "clean_text"),
    )
    return joined.fillna(0, ["n_removed_lines", "n_removed_words"]).withColumns(
        {
            "kept": ~F.col("base_failed")
            & (F.col("n_removed_words") <= F.col("n_words") * max_removed_share),
            "clean_text": F.arrow_udf(_remove_lines, "string")(
                text_or_empty(), "clean_text"
            ),
        }
    )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five statistics of the full text and the ``base_failed`` flag, overwriting columns of the same name.

    ``n_words`` counts the words, ``word_chars`` their code points, and ``n_symbols`` the characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered
    by a repeated trigram. ``base_failed`` is true if the text is too short or mostly repetition.
    """
    stats = map_texts(
        _compute_statistics, ", ".join(f"{name} bigint" for name in _STATISTIC_COLUMNS)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return docs.withColumns(
        {name: stats[name] for name in _STATISTIC_COLUMNS}
    ).withColumn("base_failed", failed)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and rule results, using ``source`` as the host."""
    results = apply_quality_rules(read_corpus(spark, data_dir))
    return results.select(
        "doc_id",
        *_STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def _find_boilerplate_lines(
    docs: DataFrame, key: Column, host_col: str, max_documents: int, max_share: float
) -> DataFrame:
    """Return the line ``numbers``, ``n_removed_lines`` and ``n_removed_words`` for each ``key`` with boilerplate."""
    texts = docs.select(
        key.alias("key"),
        F.xxhash64(host_col).alias("host"),
        F.xxhash64("text").alias("content"),
        "text",
    )
    words = F.regexp_extract_all(F.lower("line"), F.lit(WORD_PATTERN), 0)
    lines = stage(
        texts.select(
            "key",
            "host",
            "content",
            F.posexplode_outer(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("words", words)
        .select(
            "key",
            "host",
            "content",
            "number",
            F.xxhash64("words").alias("line"),
            F.size("words").alias("n_words"),
        )
    )
    host_counts = stage(
        lines.groupBy("host").agg(F.count_distinct("content").alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    recurring = stage(line_counts.filter(F.col("documents") > min(2, max_documents)))
    limit = F.least(
        F.lit(max_documents), F.greatest(F.lit(2), F.col("host_documents") * max_share)
    )
    boilerplate = stage(
        skew_join(recurring, host_counts, "host")
        .filter(F.col("documents") > limit)
        .select("host", "line")
    )
    removed_lines = skew_join(lines, boilerplate, ["host", "line"], "semi")
    lines_by_key = removed_lines.groupBy("key").agg(
        F.collect_set(F.struct("number", "n_words")).alias("lines")
    )
    return lines_by_key.select(
        "key",
        F.col("lines.number").alias("numbers"),
        F.size("lines").cast("long").alias("n_removed_lines"),
        F.aggregate(
            "lines", F.lit(0).cast("long"), lambda acc, line: acc + line.n_words
        ).alias("n_removed_words"),
    )


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    def drop_lines(text: str, to_drop: set[int]) -> str:
        return "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in to_drop
        )

    pairs = zip(texts.to_pylist(), numbers.to_pylist())
    return pa.array(
        [
            drop_lines(text, set(to_drop)) if to_drop else text
            for text, to_drop in pairs
        ],
        pa.string(),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    symbols = SYMBOLS.encode()
    n_symbols = [len(text) - len(text.translate(None, symbols)) for text in raw_texts]
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    )
    n_dup_lines = [len(lines) - len(set(lines)) for lines in non_blank_lines]
    columns = (
        words.counts,
        words.total(word_lengths),
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], _STATISTIC_COLUMNS
    )


def _count_repeated_words(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    ngrams_per_text = np.maximum(words.counts - ngram_size + 1, 0)
    starts = words.window_starts(ngrams_per_text)
    ngram_ids = factorize_columns(
        [words.owners[starts], *words.windows(ngram_size, ngrams_per_text)]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
