"""Find benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Equal windows have equal fingerprints,
so every shared span of at least one window is guaranteed to be found. Adjacent windows usually share a fingerprint,
so the benchmark reduces to a few hashes per item, which are broadcast to avoid shuffling the corpus. Only the
matches are shuffled: each is extended from its k-gram to the full window, verified word for word, and merged with
adjacent matches into spans. The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.columns import ascii_lower, row_key, text_or_empty, word_count
from tieout.llm.tables import (
    lookup_join,
    broadcast_bytes,
    read_corpus,
    skew_join,
    sparse_join,
)
from tieout.operators.frames import union_by_name
from tieout.workspace import stage, stage_result

WINDOW_WORDS = 10

# A word is a run of ASCII letters, digits and non-ASCII characters, so ASCII punctuation does not affect matching.
# List separators individually: Java checks those with one table lookup, but checks ranges sequentially (3x slower).
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_FINGERPRINT_BYTES = 8

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), doc_windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
          FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each row with its benchmark matches in four columns, replacing existing columns of the same name.

    A window is ``window_size`` consecutive words of a benchmark item (``item_id``, ``text``), or all words of a
    shorter item. Matching ignores ASCII case and punctuation. ``spans`` lists the maximal word ranges covered by
    matching windows, as ``start`` and exclusive ``end``. ``n_hit`` is their total length and ``n_words`` is the
    document's word count. ``item_ids`` lists the matched items, sorted as strings.

    Null or empty text has no words in either input. Items that share an id count as one item; an item with a null
    id is matched but not listed. Documents with null or duplicate ids are each evaluated on their own text. An
    empty benchmark produces no matches.
    """
    counted_docs = docs.withColumn(
        "n_words", word_count(text_or_empty(), _WORD_PATTERN)
    )
    return lookup_join(
        counted_docs, row_key(), _find_contamination(docs, benchmark, window_size)
    ).withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the input rows, unchanged, for which ``mark_contamination`` finds no match."""
    contaminated_keys = _find_contamination(docs, benchmark, window_size).select("key")
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return sparse_join(keyed_docs, contaminated_keys, "key", "anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matched benchmark item ids."""
    return mark_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return ``key``, ``spans``, ``n_hit`` and ``item_ids`` for the contaminated rows."""
    if window_size < 1:
        raise ValueError("A window needs at least one word.")

    def find_matches() -> DataFrame:
        items = benchmark.select(
            F.col("item_id").cast("string"), _extract_words().alias("words")
        )
        items = items.withColumn(
            "width", F.least(F.size("words"), F.lit(window_size))
        ).filter(F.col("width") > 0)
        widths = sorted(
            width for (width,) in items.select("width").distinct().collect()
        ) or [window_size]
        item_windows = stage(
            _fingerprint_windows(items, window_size)
            .select("item_id", "fingerprint", _extract_passage())
            .distinct()
        )

        corpus = docs.select(row_key().alias("key"), _extract_words().alias("words"))
        candidates = _join_fingerprints(
            _fingerprint_windows(
                corpus.withColumn("width", F.explode(F.lit(widths))), window_size
            ),
            item_windows,
        )
        matches = stage(
            skew_join(candidates, item_windows.select("passage"), "passage", "semi")
        )

        passages = stage(matches.select("key", "passage").distinct())
        matched_items = skew_join(
            passages, item_windows.select("passage", "item_id"), "passage"
        )
        item_ids = matched_items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return _merge_into_spans(matches).join(item_ids, "key")

    return stage_result(docs.sparkSession, find_matches)


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _extract_passage() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("width")), " "
    ).alias("passage")


def _fingerprint_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into one row per sliding window of ``width`` words, with ``start`` and ``fingerprint``.

    k is half the width, rounded up. Whole-stage codegen pipelines the exploded rows into the next join without
    copying the ``words`` array.
    """
    k = F.ceil(F.col("width") / 2).cast("int")
    word_hashes = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    kgram_hashes = _combine_sliding_hashes(
        word_hashes,
        k,
        math.ceil(max_width / 2),
        lambda left, right: F.xxhash64(left, right),
    )
    min_hashes = _combine_sliding_hashes(
        kgram_hashes,
        F.col("width") - k + 1,
        max_width // 2 + 1,
        lambda left, right: F.least(left, right),
    )
    # With a non-outer explode, Spark would infer an empty-array filter that processes every text a second time.
    return min_hashes.select(
        *texts.columns, F.posexplode_outer("hashes").alias("start", "fingerprint")
    )


def _combine_sliding_hashes(
    texts: DataFrame,
    length: Column,
    max_length: int,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Reduce each sliding window of ``hashes`` to one value, doubling the window size each step up to ``length``."""
    for step in range((max_length - 1).bit_length()):
        shift = F.greatest(F.lit(0), F.least(F.lit(2**step), length - 2**step))
        count = F.greatest(F.lit(0), F.size("hashes") - shift)
        slices = F.slice("hashes", 1, count), F.slice("hashes", 1 + shift, count)
        texts = texts.withColumn("hashes", F.zip_with(*slices, combine))
    return texts


def _join_fingerprints(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows whose fingerprint occurs in the benchmark, each with its full ``passage``.

    If the fingerprints exceed the broadcast size limit, they are split into blocks and the corpus is scanned once
    per block. This transfers less data than shuffling one row per word.
    """
    fingerprints = item_windows.select("fingerprint").distinct()
    n_blocks = max(
        1,
        math.ceil(
            fingerprints.count()
            * _FINGERPRINT_BYTES
            / broadcast_bytes(item_windows.sparkSession)
        ),
    )

    def join_block(block: int) -> DataFrame:
        block_fingerprints = F.broadcast(
            fingerprints.filter(F.pmod("fingerprint", F.lit(n_blocks)) == block)
        )
        return stage(
            doc_windows.join(block_fingerprints, "fingerprint", "semi").select(
                "key", "start", "width", _extract_passage()
            )
        )

    return union_by_name(*map(join_block, range(n_blocks)))


def _merge_into_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows. Group size is bounded by the document's word count."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.groupBy("key", "start")
        .agg((F.col("start") + F.max("width")).alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )
