"""Score document quality with weighted k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text becomes a TF-IDF vector of hashed terms: its words and its *word shapes*. Shapes preserve the case and
punctuation that distinguish prose from all-caps text, lists and spam. A truncated SVD of the labelled vectors gives
the latent components (Deerwester et al., 1990). The labelled vectors are broadcast, and each task multiplies blocks
of document vectors with all of them, so the search is exact and needs no shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import TokenizedTexts, hash_strings, map_texts
from tieout.llm.columns import text_or_empty
from tieout.llm.tables import (
    is_label_held_out,
    sample_labelled_texts,
    read_corpus,
    sample_by_key,
    get_training_labels,
)
from tieout.workspace import scratch_scope, stage

MAX_EXAMPLES = 6_000
THRESHOLD = 0.3

_WORD_BUCKETS = _SHAPE_BUCKETS = 512
# One extra term marks a word that is identical to the previous word.
_REPETITION_TERM_INDEX = _WORD_BUCKETS + _SHAPE_BUCKETS
_NUM_TERMS = _REPETITION_TERM_INDEX + 1
_ROWS_PER_BLOCK = 256
_TIE_TOLERANCE = 1e-9

# Map uppercase letters to "A", digits to "9", and lowercase letters and all non-ASCII bytes to "a".
_BYTE_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


class QualityModel(NamedTuple):
    """A fitted k-NN model.

    ``projection`` maps term weights to the latent space, where the labelled ``examples`` are unit vectors.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, n_components: int = 48
) -> QualityModel:
    """Fit the model on a hash-based sample of at most ``max_examples`` distinct, untruncated texts.

    ``labelled`` has the columns ``text`` and ``label``. Multiple labels for a text are averaged, null texts are
    treated as empty, and null labels are ignored. One fixed-length vector per example is collected to the driver.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_term_weights(texts).astype(np.float32)),
            pa.list_(pa.float32()),
        )

    with scratch_scope(labelled.sparkSession):
        examples = stage(
            labelled.select(text_or_empty().alias("text"), "label").dropna()
        )
        sample = (
            sample_by_key(examples, "text", max_examples)
            .groupBy("text")
            .agg(F.avg("label").alias("label"))
        )
        table = sample.select(
            F.xxhash64("text").alias("rank"),
            "label",
            map_texts(vectorize, "array<float>"),
        ).toArrow()
    order = np.argsort(table["rank"].to_numpy())
    weights = pc.list_flatten(table[2]).to_numpy().reshape(-1, _NUM_TERMS)[order]
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalize_rows(weights * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(n_components, len(weights))]
    )
    return QualityModel(
        projection,
        _normalize_rows(weights @ projection),
        table["label"].to_numpy()[order],
    )


def embed_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return a unit-length embedding for each text, or a zero vector for a text with no words."""
    return _normalize_rows(_compute_term_weights(texts) @ projection)


def quality_score(
    spark: SparkSession,
    model: QualityModel,
    n_neighbours: int = 10,
    exponent: float = 8.0,
) -> Column:
    """Return a column with the weighted mean label of the ``n_neighbours`` examples nearest to ``text``.

    Each neighbour is weighted by its cosine similarity raised to ``exponent``. Examples tied with the last
    neighbour are included. A text with no similar examples, such as a null or empty one, gets the mean of all
    labels, or 0.5 if the model has none.
    """
    model_bc = spark.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        projection, examples, labels = model_bc.value
        if not len(labels):
            return pa.array(np.full(len(texts), 0.5))
        vectors = embed_texts(texts, projection)
        scores = np.full(len(texts), labels.mean())
        kth = -min(n_neighbours, len(labels))
        for start in range(0, len(texts), _ROWS_PER_BLOCK):
            block = slice(start, start + _ROWS_PER_BLOCK)
            cosines = vectors[block] @ examples.T
            cutoffs = np.maximum(
                np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbours = np.nonzero(cosines >= cutoffs)
            weights = (
                cosines[rows, neighbours] / cosines.max(axis=1)[rows]
            ) ** exponent
            label_sums, weight_sums = (
                np.bincount(rows, values, len(cosines))
                for values in (weights * labels[neighbours], weights)
            )
            np.divide(label_sums, weight_sums, out=scores[block], where=weight_sums > 0)
        return pa.array(scores.round(9))

    return map_texts(predict, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each row's ``quality_score`` as ``score``, overwriting any column of that name."""
    return docs.withColumn("score", quality_score(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose ``quality_score`` is at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Run ``fit_quality_model`` on the documents that have a ``quality`` label and are not held out."""
    return fit_quality_model(
        sample_labelled_texts(
            docs, get_training_labels(labels, "quality"), MAX_EXAMPLES
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``THRESHOLD``."""
    docs = read_corpus(spark, data_dir)
    scored = score_quality(
        docs, fit_on_labels(docs, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_label_held_out().alias("held_out"), "score", predicted
    )


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term frequencies per text, square-root scaled so that common terms do not dominate."""
    words = TokenizedTexts(texts)
    word_terms = (hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS).astype(
        np.int64
    )[words.codes]
    shape_terms = _WORD_BUCKETS + _hash_word_shapes(words.vocabulary)[words.codes]
    shape_terms[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    ] = _REPETITION_TERM_INDEX
    flat_indices = np.concatenate(
        [words.owners * _NUM_TERMS + terms for terms in (word_terms, shape_terms)]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
    return np.sqrt(counts).reshape(-1, _NUM_TERMS)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape, its character classes with runs collapsed: ``Hello,`` has the shape ``Aa,``."""
    joined = b" ".join(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))
    classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    shapes = TokenizedTexts(
        pa.array(
            [classes[np.diff(classes, prepend=ord(" ")) != 0].tobytes()], pa.string()
        )
    )
    return (hash_strings(shapes.vocabulary) % _SHAPE_BUCKETS).astype(np.int64)[
        shapes.codes
    ]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
