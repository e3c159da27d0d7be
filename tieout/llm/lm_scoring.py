"""Score documents by their marginal likelihood under a unigram language model of subword pieces.

The model represents a text as a sequence of pieces from an existing vocabulary, followed by an end-of-sequence
(EOS) token. Pieces never cross word boundaries, so the sum over all segmentations of a text factorises by word.
Spark therefore counts the words in the corpus, evaluates one lattice per *distinct* word, and sums the log
probabilities per document. The most frequent words are broadcast and the rest are joined, which keeps hot keys
out of the join while still scoring every word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    TokenizedTexts,
    byte_lengths,
    chunk_by_size,
    map_texts,
    chunk_texts,
)
from tieout.llm.columns import in_fold, text_or_empty
from tieout.llm.lattice import Lattice, PieceTrie
from tieout.llm.tables import select_most_frequent, read_corpus, skew_join
from tieout.llm.token_counts import resolve_tokenizer_path
from tieout.workspace import stage, stage_result

# Total pseudo-count given to the prior, which comes from the vocabulary's own scores.
PRIOR_STRENGTH = 1000.0
END_PRIOR = 0.001

_MAX_BROADCAST_WORD_BYTES = 32
_COUNT_CHUNK_BYTES = 12 << 20
_LATTICE_CHUNK_BYTES = 32 << 10


def read_pieces(model_path: str | Path) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model that can occur in lowercased words, with their probabilities.

    A unigram model stores log probabilities. A BPE model stores integer ranks instead, which are converted to
    weights using Zipf's law. All 256 single bytes are included as a fallback, so any word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = sorted(
        (i for i in range(len(model)) if not any(check(i) for check in special_checks)),
        key=model.get_score,
    )[::-1]
    scores = np.array(model.get_score(ids))
    weights = (
        1 / np.arange(1, len(ids) + 1) if (scores % 1 == 0).all() else np.exp(scores)
    )
    pieces = defaultdict(float, {bytes([byte]): weights.min() for byte in range(256)})
    for raw_piece, weight in zip(model.id_to_piece(ids), weights):
        piece = raw_piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            pieces[piece] += weight
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


def score_documents(
    docs: DataFrame,
    pieces: dict[bytes, float],
    held_out: Column,
    em_iterations: int = 2,
    max_broadcast_words: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``held_out`` and ``score``, the log10 probability of the text, for each input row.

    Texts are ASCII-lowercased and split into words. ``pieces`` comes from ``read_pieces``. Its probabilities are
    re-estimated on the rows that are not ``held_out`` with ``em_iterations`` rounds of expectation maximisation
    (EM). With zero iterations they are used as given.

    ``base_score`` is a baseline from a word-level unigram model with add-one smoothing and an EOS token.
    ``n_tokens`` counts the document's words plus EOS, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as EOS alone. Duplicate rows are each counted, other columns are ignored, and
    empty input gives an empty result.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select(
        "doc_id", text_or_empty().alias("text"), held_out.alias("held_out")
    )

    def compute_scores() -> DataFrame:
        word_counts = stage(_count_words(docs))
        train_words = word_counts.filter(F.col("count") > 0)
        n_train_docs = docs.filter(~F.col("held_out")).count()
        n_words, n_distinct = train_words.select(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        n_tokens = n_words + n_train_docs
        vocab_size = n_distinct + bool(n_train_docs)

        trie = PieceTrie(list(pieces))
        prior = np.append(np.array(list(pieces.values())) * (1 - END_PRIOR), END_PRIOR)
        log_probs = np.log(prior)
        for _ in range(em_iterations):
            piece_counts = (
                _compute_expected_counts(train_words, trie, log_probs)
                + PRIOR_STRENGTH * prior
            )
            piece_counts[-1] += n_train_docs
            log_probs = np.log(piece_counts / piece_counts.sum())

        length = F.col("n_words") + 1
        base_score = (
            F.col("log_count")
            + math.log10(n_train_docs + 1)
            - length * math.log10(n_tokens + vocab_size + 1)
        )
        return _aggregate_word_scores(
            docs, stage(_score_words(word_counts, trie, log_probs)), max_broadcast_words
        ).select(
            "doc_id",
            "held_out",
            length.alias("n_tokens"),
            (F.col("known") + int(n_train_docs > 0)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (F.col("log_prob") + float(log_probs[-1]) / math.log(10)).alias("score"),
        )

    return stage_result(docs.sparkSession, compute_scores)


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a model trained on six of the corpus's seven folds."""
    pieces = read_pieces(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return score_documents(read_corpus(spark, data_dir), pieces, held_out=in_fold(7, 2))


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` in the training set, which may be 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES):
                words = TokenizedTexts(pc.ascii_lower(batch["text"][chunk]))
                counts = np.bincount(
                    words.codes[in_training[chunk][words.owners]],
                    minlength=len(words.vocabulary),
                )
                yield pa.record_batch({"word": words.vocabulary, "count": counts})

    partial_counts = docs.select("text", "held_out").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _iter_lattices(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for chunk in chunk_by_size(
            byte_lengths(batch["word"]) + 1, _LATTICE_CHUNK_BYTES
        ):
            yield batch[chunk], Lattice(batch["word"][chunk], trie)


def _compute_expected_counts(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count in the training words. Collects one value per piece to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probs))
        for batch, lattice in _iter_lattices(batches, trie):
            counts += lattice.expected_uses(log_probs, batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        words.mapInArrow(run_e_step, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_probs))


def _score_words(words: DataFrame, trie: PieceTrie, log_probs: np.ndarray) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattice in _iter_lattices(batches, trie):
            yield batch.append_column(
                "log_prob", pa.array(lattice.log_likelihoods(log_probs) / math.log(10))
            )

    return words.mapInArrow(
        score_partition, "word string, count bigint, log_prob double"
    )


def _aggregate_word_scores(
    docs: DataFrame, scores: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Compute ``n_words`` per document, and sum ``known``, ``log_count`` and ``log_prob`` over its words."""
    metrics = ("known", "log_count", "log_prob")
    scores = scores.withColumns(
        {
            "known": (F.col("count") > 0).cast("long"),
            "log_count": F.log10(F.col("count") + 1),
        }
    )
    short_words = scores.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        select_most_frequent(short_words, "count", max_broadcast_words).toArrow()
    )

    def sum_frequent_word_scores(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts))
        indices = pc.index_in(words.vocabulary, frequent_bc.value["word"])
        sums = [
            words.total(frequent_bc.value[name].take(indices).fill_null(0).to_numpy())
            for name in metrics
        ]
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
        offsets = np.searchsorted(words.owners[is_rare], np.arange(len(texts) + 1))
        rare_words = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[is_rare])
        )
        return pa.StructArray.from_arrays(
            [words.counts, *sums, rare_words], ["n_words", *metrics, "rare"]
        )

    schema = "n_words bigint, known bigint, log_count double, log_prob double, rare array<string>"
    sums = map_texts(sum_frequent_word_scores, schema)
    numbered = docs.select("doc_id", "held_out", sums.alias("sums")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    # Materialise the generated row ids so they stay stable. They are unique even when doc_id is not.
    partial_sums = stage(numbered.select("row", "doc_id", "held_out", "sums.*"))
    # A word too long to broadcast, such as a pasted URL, can still be a hot key.
    rare_scores = skew_join(
        partial_sums.select("row", F.explode("rare").alias("word")), scores, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in metrics)).alias("rest")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in metrics
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)
