"""Tests for toxicity scoring. The insults are made-up nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tieout.llm import toxicity
from tieout.llm.tables import is_label_held_out, read_corpus
from tieout.llm.toxicity import fit_toxicity_model, score_toxicity, toxicity_scores
from tieout.operators.frames import create_literal_df

INSULTS = ["grolx", "Snerkwad!", "zzyphead", "(zzypface)"]


def generate_clean_text(rng):
    return generate_text(rng, rng.randint(20, 200))


def toxic(rng):
    return (
        f"{generate_clean_text(rng)} {rng.choice(INSULTS)} {generate_clean_text(rng)}"
    )


@pytest.fixture(scope="module")
def training_sets(spark):
    rng = random.Random(1)
    positives = [toxic(rng) for _ in range(80)]
    unlabelled = [toxic(rng) for _ in range(160)] + [
        generate_clean_text(rng) for _ in range(640)
    ]
    return create_documents_df(
        spark, make_document_rows(positives)
    ), add_conflicting_columns(
        create_documents_df(spark, [*make_document_rows(unlabelled), *EDGE_CASE_ROWS])
    )


@pytest.fixture(scope="module")
def model(training_sets):
    return fit_toxicity_model(*training_sets, prior=0.2)


def score_texts(spark, model, texts):
    scored_df = score_toxicity(
        add_conflicting_columns(
            create_documents_df(spark, make_document_rows(texts)), "score"
        ),
        model,
    )
    return [
        score for (score,) in collect_rows(scored_df.orderBy("doc_id").select("score"))
    ]


def test_detects_toxic_text_when_most_positives_are_unlabelled(spark, model, rng):
    assert min(score_texts(spark, model, [toxic(rng) for _ in range(100)])) >= 0.5
    assert (
        sum(
            score >= 0.5
            for score in score_texts(
                spark, model, [generate_clean_text(rng) for _ in range(200)]
            )
        )
        <= 2
    )


def test_scores_end_of_long_text_and_unseen_word_with_known_stem(spark, model):
    clean_score, toxic_score, unseen_word_score = score_texts(
        spark, model, ["the of " * 500_000, "the of " * 500_000 + "GROLX", "zzypbrain"]
    )
    assert clean_score < unseen_word_score and clean_score < 0.5 < toxic_score


def test_distinct_words_sharing_stem_are_toxic_when_single_word_is_clean(spark, rng):
    def generate_stem_text(n_words):
        return " ".join(
            [
                generate_clean_text(rng),
                *(f"blerg{rng.randrange(10**6)}" for _ in range(n_words)),
            ]
        )

    positives = [generate_stem_text(4) for _ in range(60)]
    unlabelled = [
        generate_stem_text(n_words) for n_words in [4] * 120 + [1] * 160 + [0] * 320
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, make_document_rows(positives)),
        create_documents_df(spark, make_document_rows(unlabelled)),
        prior=0.2,
    )
    single_word_score, repeated_word_score, toxic_score = score_texts(
        spark,
        model,
        [
            generate_stem_text(1),
            "Blergy, blergy BLERGY! (blergy)",
            generate_stem_text(4),
        ],
    )
    assert max(single_word_score, repeated_word_score) < 0.5 < toxic_score


def test_edge_case_rows_score_as_clean(spark, model):
    scored_rows = collect_rows(
        score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert_same_rows((row[:3] for row in scored_rows), EDGE_CASE_ROWS)
    assert all(0 <= row[3] < 0.5 for row in scored_rows)
    assert score_texts(spark, model, []) == []


def test_model_fit_on_capped_sample_is_independent_of_partitioning(training_sets):
    first, second = (
        fit_toxicity_model(
            *(df.repartition(n) for df in training_sets), 0.2, max_toxic=50
        )
        for n in (1, 5)
    )
    assert (first.terms, first.weights.tolist(), first.bias) == (
        second.terms,
        second.weights.tolist(),
        second.bias,
    )


def test_uses_all_unlabelled_texts_and_keeps_all_predictive_terms(spark):
    insults = [f"q{number:04d}" for number in range(1100)]
    positives = [" ".join([*insults, "turnip", str(number)]) for number in range(30)]
    positives += [f"grolx {number}" for number in range(20)]
    # The benign word is common, but only in texts with high hash values, so hash-based sampling would miss it.
    clean_df, benign_word_df = (
        spark.range(30_000).selectExpr(f"'{word} ' || id AS text")
        for word in ("calm", "turnip")
    )
    positives = create_documents_df(spark, make_document_rows(positives)).select("text")
    model = fit_toxicity_model(
        positives,
        clean_df.union(benign_word_df.filter("xxhash64(text) > 4e18")).union(positives),
        prior=0.05,
    )
    terms = set(model.terms.to_pylist())
    assert "turnip " not in terms
    assert {f"{word} " for word in [*insults, "grolx"]} <= terms


def test_pattern_aggregation_matches_on_executors_and_driver(spark, monkeypatch):
    rows = [([], 1, 50), ([0, 2], 3, 1), ([2], 0, 7)]
    patterns_df = create_literal_df(
        spark, rows, "features array<int>, toxic bigint, unlabelled bigint"
    ).repartition(4)
    for limit in (100, 0):
        monkeypatch.setattr(toxicity, "_COLLECTED_NUMBERS", limit)
        totals = toxicity._make_pattern_aggregator(patterns_df)(
            lambda batch: np.stack(
                [batch.by_feature(counts, 3) for counts in batch[2:]]
            )
        )
        assert totals.tolist() == [[3, 0, 3, 4], [1, 0, 8, 58]]


def test_scores_fall_back_to_prior_without_positive_examples(spark, training_sets):
    empty_df = create_documents_df(spark, [])
    assert score_texts(
        spark, fit_toxicity_model(empty_df, training_sets[1], 0.2), ["grolx", None]
    ) == pytest.approx([0.2, 0.2])
    assert score_texts(
        spark, fit_toxicity_model(empty_df, empty_df, 0.0), ["grolx"]
    ) == pytest.approx([0.0], abs=1e-9)
    single_example_model = fit_toxicity_model(
        create_documents_df(spark, make_document_rows(["grolx"])),
        create_documents_df(spark, EDGE_CASE_ROWS),
        0.2,
    )
    assert max(score_texts(spark, single_example_model, ["grolx", ""])) < 0.5


def test_predicts_held_out_labels_without_leakage(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.1")
    labels_df = read_corpus(spark, data_dir, "labels")
    result_df = toxicity_scores(spark, data_dir)
    positive_rates = dict(
        collect_rows(
            result_df.filter("held_out")
            .join(labels_df, "doc_id")
            .groupBy("toxic")
            .avg("predicted")
        )
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(is_label_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        collect_rows(toxicity_scores(spark, str(tmp_path))), collect_rows(result_df)
    )
