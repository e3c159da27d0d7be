"""Tests for the quality classifier. Low-quality examples are generated by corrupting synthetic text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tieout.llm.quality_model import (
    drop_low_quality,
    fit_quality_model,
    embed_texts,
    quality_scores,
    score_quality,
)
from tieout.llm.tables import is_label_held_out, read_corpus
from tieout.operators.frames import create_literal_df

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:9] for _ in range(12)),
]


def generate_low_quality_text(rng):
    return rng.choice(TEXT_CORRUPTIONS)(generate_text(rng, 60).split())


def create_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, rng.randint(20, 300)), 1) for _ in range(150)] + [
        (generate_low_quality_text(rng), 0) for _ in range(45)
    ]
    return add_conflicting_columns(
        create_labelled_df(spark, [*rows, (None, 1), ("no label", None)]), "rank"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(examples)


def score_texts(spark, model, texts):
    scored_df = score_quality(
        add_conflicting_columns(
            create_documents_df(spark, make_document_rows(texts), partitions=2), "score"
        ),
        model,
    )
    return [
        score for (score,) in collect_rows(scored_df.orderBy("doc_id").select("score"))
    ]


def test_blockwise_knn_scores_match_brute_force(spark, model, rng):
    texts = [
        f"{generate_text(rng, rng.randint(1, 90))} {generate_low_quality_text(rng)[: rng.randint(0, 400)]}"
        for _ in range(700)
    ]
    expected = []
    for embedding in embed_texts(pa.array(texts), model.projection):
        similarities = model.examples @ embedding
        nearest = np.argsort(-similarities)[:10]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 8)
        )
    assert sum(0.05 < score < 0.95 for score in expected) > 10
    assert score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-8)


def test_drops_low_quality_rows_and_preserves_others(spark, model, rng):
    expected_rows = [
        *make_document_rows([generate_text(rng, n) for n in (15, 80, 400, 200_000)]),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [
                *expected_rows,
                *make_document_rows(generate_low_quality_text(rng) for _ in range(30)),
            ],
        ),
        "score",
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text", "source")), expected_rows
    )


def test_includes_all_tied_neighbours_and_averages_conflicting_labels(spark):
    tied_examples = [
        ("same" + " " * n_spaces + "words", int(n_spaces <= 6))
        for n_spaces in range(1, 25)
    ]
    model = fit_quality_model(
        create_labelled_df(spark, [*tied_examples, ("#?", 0), ("#?", 1)])
    )
    assert score_texts(spark, model, ["same words", "#?", "", None]) == pytest.approx(
        [0.25, 0.5, 6.5 / 25, 6.5 / 25]
    )


def test_capped_training_sample_is_independent_of_partitioning(examples):
    first_model, second_model = (
        fit_quality_model(examples.repartition(n), max_examples=40) for n in (1, 5)
    )
    assert len(first_model.labels) == 40 and all(
        map(np.array_equal, first_model, second_model)
    )


def test_handles_empty_training_set_and_empty_corpus(spark, model):
    assert score_texts(
        spark, fit_quality_model(create_labelled_df(spark, [])), ["any text", None]
    ) == [0.5, 0.5]
    assert score_texts(spark, model, []) == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_corpus(spark, sample_dir, "labels")
    result = quality_scores(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result)
    positive_rates = dict(
        collect_rows(
            result.filter("held_out")
            .join(labels, "doc_id")
            .groupBy("quality")
            .avg("predicted")
        )
    )
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.98

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(is_label_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        collect_rows(quality_scores(spark, str(tmp_path))), collect_rows(result)
    )
