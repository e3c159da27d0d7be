"""Score toxicity with a positive-unlabelled (PU) classifier trained on confirmed toxic and unlabelled texts.

Moderators confirm toxic texts; the rest are unverified. Given the fraction of toxic text in the corpus (the class
*prior*), the loss on clean text can still be estimated as the loss on unlabelled text minus the prior times the
loss on toxic text. Clamping this estimate at zero prevents the model from overfitting the confirmed examples
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NIPS 2017).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    TokenizedTexts,
    map_texts,
    concat_ranges,
    find_run_starts,
    chunk_texts,
)
from tieout.llm.columns import text_or_empty
from tieout.llm.tables import (
    is_label_held_out,
    sample_labelled_texts,
    read_corpus,
    sample_by_key,
    sparse_join,
    get_training_labels,
)
from tieout.operators.frames import union_by_name
from tieout.workspace import scratch_scope, stage

MAX_TOXIC_EXAMPLES = 4_000
THRESHOLD = 0.5

_PUNCTUATION = string.punctuation + "«»“”‘’„…¿¡"
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_SHARE = 0.25
_MIN_TOXIC_TEXTS = 3
# Stems recur by chance in long texts, so a word family requires one extra variant per this many distinct words.
_WORDS_PER_VARIANT = 400
_STEPS = 400
_LEARNING_RATE = 0.08
_SPARSITY = 25.0
# Above this many values, feature patterns stay on the executors and each training step runs as a Spark job.
_COLLECTED_NUMBERS = 4_000_000


class ToxicityModel(NamedTuple):
    """Linear model over the ``terms`` in a text, where each term is a word or a word prefix.

    Each term has two ``weights``: one for its presence, and one for a *word family* (several distinct words sharing
    it as a prefix). Several related insults therefore outweigh one benign word that has the same prefix.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        text_ids, feature_ids = _extract_features(texts, self.terms)
        return pa.array(
            _sigmoid(
                np.bincount(text_ids, self.weights[feature_ids], len(texts)) + self.bias
            )
        )


class _FeaturePatterns(NamedTuple):
    """Feature sets as sparse (``rows``, ``features``) index pairs, with toxic and unlabelled text counts per set."""

    rows: np.ndarray
    features: np.ndarray
    toxic: np.ndarray
    unlabelled: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> _FeaturePatterns:
        feature_lists = table["features"]
        columns = (
            pc.list_parent_indices(feature_lists),
            pc.list_flatten(feature_lists),
            table["toxic"],
            table["unlabelled"],
        )
        return cls(*(column.to_numpy().astype(np.int64) for column in columns))

    def by_feature(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the per-pattern ``values`` by feature, and append the total over all patterns."""
        return np.append(
            np.bincount(self.features, values[self.rows], n_features), values.sum()
        )


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most ``max_toxic`` distinct toxic texts, sampled by hash, and all distinct unlabelled texts.

    Terms are counted in Spark over the full texts, and every predictive term is kept. Null text is treated as empty.
    If either input is empty, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")

    text = text_or_empty().alias("text")
    with scratch_scope(toxic.sparkSession):
        toxic = stage(sample_by_key(toxic.select(text), "text", max_toxic).distinct())
        unlabelled, n_unlabelled = _deduplicate_texts(unlabelled.select(text))
        n_toxic = toxic.count()
        if not n_toxic or not n_unlabelled or prior in (0, 1):
            clipped_prior = np.clip(prior, 1e-12, 1 - 1e-12)
            return ToxicityModel(
                pa.array([], pa.string()),
                np.zeros(0),
                float(np.log(clipped_prior / (1 - clipped_prior))),
            )
        terms = _select_toxic_terms(toxic, unlabelled, n_toxic, n_unlabelled, prior)

        def build_feature_lists(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids = _extract_features(texts, terms)
            return pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)),
                feature_ids.astype(np.int32),
            )

        # Group texts with identical features into one weighted example. Most texts have no features.
        examples = union_by_name(
            toxic.withColumn("confirmed", F.lit(True)),
            unlabelled.withColumn("confirmed", F.lit(False)),
        )
        patterns = examples.groupBy(
            map_texts(build_feature_lists, "array<int>").alias("features")
        ).agg(
            F.count_if("confirmed").alias("toxic"),
            F.count_if(~F.col("confirmed")).alias("unlabelled"),
        )
        return ToxicityModel(
            terms, *_minimise_pu_risk(stage(patterns), 2 * len(terms), prior)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column between 0 and 1 that depends only on each row's full text.

    Null text is treated as empty and gets the same score as any text with no predictive terms.
    """
    return docs.withColumn("score", map_texts(model.score, "double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document. Non-toxic labels are used only to estimate the prior."""
    docs = read_corpus(spark, data_dir)
    labels = get_training_labels(read_corpus(spark, data_dir, "labels"), "toxic")
    toxic = sample_labelled_texts(
        docs, labels.filter(F.col("label") == 1), MAX_TOXIC_EXAMPLES
    )
    model = fit_toxicity_model(
        toxic,
        docs.filter(~is_label_held_out()),
        prior=labels.select(F.avg("label")).first()[0] or 0.0,
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_label_held_out().alias("held_out"), "score", predicted
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts with a duplicate hash are shuffled and staged."""
    hashed_texts = texts.withColumn("digest", F.xxhash64("text"))
    hash_counts = stage(hashed_texts.groupBy("digest").count())
    duplicate_hashes = stage(hash_counts.filter("count > 1").select("digest"))
    deduplicated_texts = stage(
        sparse_join(hashed_texts, duplicate_hashes, "digest", "semi")
        .select("text")
        .distinct()
    )
    singleton_texts = sparse_join(
        hashed_texts, duplicate_hashes, "digest", "anti"
    ).select("text")
    return (
        union_by_name(singleton_texts, deduplicated_texts),
        hash_counts.filter("count = 1").count() + deduplicated_texts.count(),
    )


def _normalize_words(tokenized: TokenizedTexts) -> pa.DictionaryArray:
    """Lowercase each vocabulary entry, strip surrounding punctuation and append a space as an end-of-word marker."""
    trimmed = pc.utf8_trim(pc.utf8_lower(tokenized.vocabulary), _PUNCTUATION)
    return pc.binary_join_element_wise(trimmed, "", " ").dictionary_encode()


def _build_term_variants(words: pa.Array) -> list[pa.Array]:
    """Return the normalised words, followed by their prefixes at each stem length."""
    return [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
    ]


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text id, feature id) pairs. Term ``i`` has features ``2i`` (presence) and ``2i + 1`` (family)."""
    text_ids, term_ids, has_family = _find_term_occurrences(texts, terms)
    n_features = 1 + has_family
    return np.repeat(text_ids, n_features), concat_ranges(2 * term_ids, n_features)


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted, distinct (text id, term id) pairs and whether the term has a word family in that text."""
    tokenized = TokenizedTexts(texts)
    words = _normalize_words(tokenized)
    word_text_ids, word_ids, _ = _count_pairs(
        tokenized.owners, words.indices.to_numpy()[tokenized.codes]
    )
    term_lookup = np.sort(
        [
            pc.index_in(variants, terms).fill_null(-1).to_numpy()
            for variants in _build_term_variants(words.dictionary)
        ],
        0,
    )
    # A short word equals its own prefix at several lengths, so mask the duplicates to count it once.
    term_lookup[1:][term_lookup[1:] == term_lookup[:-1]] = -1
    variants, positions = np.nonzero((term_lookup >= 0)[:, word_ids])
    text_ids, term_ids, n_words = _count_pairs(
        word_text_ids[positions], term_lookup[variants, word_ids[positions]]
    )
    return (
        text_ids,
        term_ids,
        (n_words - 1) * _WORDS_PER_VARIANT >= np.bincount(word_text_ids)[text_ids],
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two arrays of small integers, with the count of each pair."""
    stride = int(second.max(initial=0)) + 1
    packed_pairs = np.sort(first * stride + second)
    run_starts = find_run_starts(packed_pairs)
    return *np.divmod(packed_pairs[run_starts], stride), np.diff(
        run_starts, append=len(packed_pairs)
    )


def _select_toxic_terms(
    toxic: DataFrame,
    unlabelled: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
) -> pa.Array:
    """Return all terms with a high estimated share of toxic texts, most frequent first."""
    toxic_counts = (
        _compute_document_frequencies(toxic)
        .filter(F.col("texts") >= _MIN_TOXIC_TEXTS)
        .toArrow()
    )
    toxic_counts = toxic_counts.sort_by(
        [("texts", "descending"), ("term", "ascending")]
    )
    terms = toxic_counts["term"].combine_chunks().cast(pa.string())
    corpus_counts = _compute_document_frequencies(unlabelled, terms).toArrow()
    aligned_counts = (
        corpus_counts["texts"]
        .take(pc.index_in(terms, corpus_counts["term"].cast(pa.string())))
        .fill_null(0)
        .to_numpy()
    )
    # Discount each toxic count by one to exclude the many terms that appear in one or two toxic texts by chance.
    toxic_share = (
        prior
        * ((toxic_counts["texts"].to_numpy() - 1) / n_toxic)
        / ((aligned_counts + 1) / n_unlabelled)
    )
    return terms.filter(toxic_share >= max(_MIN_TOXIC_SHARE, prior))


def _compute_document_frequencies(
    texts: DataFrame, only: pa.Array | None = None
) -> DataFrame:
    """Count the ``texts`` containing each observed ``term``, restricted to the terms in ``only`` if given."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        return (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], 1 << 20)
        )

    def count_documents(chunk: pa.Array, terms: pa.Array) -> np.ndarray:
        return np.bincount(
            _find_term_occurrences(chunk, terms)[1], minlength=len(terms)
        )

    def count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            terms = pa.concat_arrays(
                _build_term_variants(_normalize_words(TokenizedTexts(chunk)).dictionary)
            ).unique()
            yield pa.record_batch(
                {"term": terms, "texts": count_documents(chunk, terms)}
            )

    def count_selected_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_documents(chunk, only) for chunk in iter_chunks(batches)),
            np.zeros(len(only), np.int64),
        )
        yield pa.record_batch({"term": only, "texts": totals}).filter(totals > 0)

    partial_counts = texts.mapInArrow(
        count_all_terms if only is None else count_selected_terms,
        "term string, texts bigint",
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _make_pattern_aggregator(
    patterns: DataFrame,
) -> Callable[[Callable[[_FeaturePatterns], np.ndarray]], np.ndarray]:
    """Return a function that sums a metric, given as a two-row array, over all staged patterns.

    Small inputs are collected and aggregated on the driver. Larger ones are aggregated on the executors.
    """
    if patterns.select(F.sum(F.size("features") + 2)).first()[0] <= _COLLECTED_NUMBERS:
        local_patterns = _FeaturePatterns.of(
            patterns.orderBy("features").toArrow().combine_chunks()
        )
        return lambda metric_fn: metric_fn(local_patterns)

    def aggregate(metric_fn: Callable[[_FeaturePatterns], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = np.ravel(
                sum((metric_fn(_FeaturePatterns.of(batch)) for batch in batches), 0.0)
            )
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

        totals = (
            patterns.mapInArrow(sum_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
            .toArrow()
        )
        return totals.sort_by("place")[1].to_numpy().reshape(2, -1)

    return aggregate


def _minimise_pu_risk(
    patterns: DataFrame, n_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise ``toxic risk + max(0, clean risk)`` with Adam, using the sigmoid loss and non-negative weights."""
    aggregate = _make_pattern_aggregator(patterns)
    counts = aggregate(
        lambda batch: np.stack(
            [batch.by_feature(n, n_features) for n in (batch.toxic, batch.unlabelled)]
        )
    )
    has_min_support = counts[0, :-1] >= _MIN_TOXIC_TEXTS
    (toxic_counts, unlabelled_counts), (n_toxic, n_unlabelled) = (
        counts[:, :-1] * has_min_support,
        counts[:, -1],
    )

    def compute_risk_gradients(batch: _FeaturePatterns) -> np.ndarray:
        """Return one row each for toxic and clean text: the gradient of the weighted scores, then their sum."""
        scores = _sigmoid(
            np.bincount(batch.rows, parameters[batch.features], len(batch.toxic))
            + parameters[-1]
        )
        toxic_weights = prior * batch.toxic / n_toxic
        weighted_scores = (
            toxic_weights * scores,
            (batch.unlabelled / n_unlabelled - toxic_weights) * scores,
        )
        return np.stack(
            [
                np.append(batch.by_feature(loss * (1 - scores), n_features), loss.sum())
                for loss in weighted_scores
            ]
        )

    # Adaptive lasso: features more likely to have appeared in toxic texts by chance get a larger L1 penalty.
    toxic_share = n_toxic / (n_toxic + n_unlabelled)
    expected_counts = (toxic_counts + unlabelled_counts) * toxic_share
    std_devs = np.sqrt(expected_counts * (1 - toxic_share)).clip(min=1e-9)
    z_scores = (toxic_counts - expected_counts) / std_devs
    l1_penalties = _SPARSITY * prior / n_toxic / z_scores.clip(min=0.5) ** 4

    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        toxic_totals, clean_totals = aggregate(compute_risk_gradients)
        risk_gradient = (clean_totals * (clean_totals[-1] > 0) - toxic_totals)[:-1]
        gradient = np.append(
            risk_gradient[:-1] * has_min_support + l1_penalties, risk_gradient[-1]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
