from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_plan_scales, assert_same_rows, collect_rows
from tieout.llm.mixing import apply_mix, plan_mix, source_mix, with_copies
from tieout.llm.tables import read_corpus


def create_sources_df(spark, word_counts):
    rows = [
        (None, "word " * n_words, source) for source, n_words in word_counts.items()
    ]
    return create_documents_df(spark, rows)


def collect_targets(plan):
    return dict(collect_rows(plan.select("source", "target")))


def test_assigns_default_weights_in_code_point_order_with_nulls_last(either_spark):
    docs = create_sources_df(
        either_spark, {"b": 90, None: 90, "B": 90, "\U0001f600": 90, "～": 90}
    )
    assert collect_targets(plan_mix(docs)) == pytest.approx(
        {"B": 50, "b": 100, "～": 150, "\U0001f600": 50, None: 100}
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # "c" is capped immediately. "b" starts at 400 and hits its cap only after the excess from "c" is redistributed.
    plan = plan_mix(create_sources_df(spark, {"a": 1040, "b": 150, "c": 10}))
    assert collect_targets(plan) == pytest.approx({"a": 720, "b": 450, "c": 30})


def test_explicit_weights_with_feasible_and_infeasible_budgets(spark):
    docs = create_sources_df(
        spark, {"a": 100, "b": 100, None: 100, "unnamed": 100, "wordless": 0}
    )
    weights = {"a": 1, "b": 3, None: 4, "wordless": 5, "absent": 9}
    expected = {"a": 25, "b": 75, None: 100, "unnamed": 0, "wordless": 0}
    assert collect_targets(plan_mix(docs, weights, budget=0.5)) == pytest.approx(
        expected
    )
    assert collect_targets(plan_mix(docs, weights, budget=50)) == expected | {
        "a": 300,
        "b": 300,
        None: 300,
    }


def test_extra_copy_probability_matches_fractional_part_of_rate(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'same text' AS text", "if(id < 12000, 'a', 'b') AS source"
    )
    copies_df = with_copies(docs, plan_mix(docs, {"a": 0.3, "b": 0.7}, seeds=[5]))
    actual = {
        (source, copies): n
        for source, copies, n in collect_rows(
            copies_df.groupBy("source", "copies").count()
        )
    }
    assert actual == pytest.approx(
        {("a", 0): 6000, ("a", 1): 6000, ("b", 1): 2000, ("b", 2): 6000}, abs=200
    )


def test_resampling_is_deterministic_and_preserves_edge_case_values(either_spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 200_000, "big"), (2, "one more", "big")]
    docs = add_conflicting_columns(
        create_documents_df(either_spark, rows),
        "rate",
        "copies",
        "size",
        "seed",
        "target",
    )
    plan = plan_mix(docs)
    rows_with_copies = collect_rows(
        with_copies(docs, plan).select("doc_id", "text", "source", "rate", "copies")
    )
    assert all(
        math.floor(rate) <= copies <= math.ceil(rate)
        for *_, rate, copies in rows_with_copies
    )

    repartitioned_df = docs.repartition(5)
    mixed_df = apply_mix(repartitioned_df, plan_mix(repartitioned_df))
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        (*row[:3], "my rate") for row in rows_with_copies for _ in range(row[-1])
    ]
    assert_same_rows(
        collect_rows(mixed_df.select("doc_id", "text", "source", "rate")), expected
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = create_documents_df(spark, [])
    assert collect_rows(apply_mix(docs, plan_mix(docs))) == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, {"a": -1})


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    assert_plan_scales(result)
    texts = collect_rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    assert Counter(collect_rows(result.select("doc_id", "size"))) == Counter(
        (i, len(split_words(text))) for i, text in texts
    )
    totals = collect_rows(
        result.groupBy("source").agg(F.max("target"), F.sum("taken"), F.sum("size"))
    )
    assert sum(row[1] for row in totals) == pytest.approx(sum(row[3] for row in totals))
    assert all(
        sampled_words == pytest.approx(target, rel=0.1)
        for _, target, sampled_words, _ in totals
    )
    assert result.filter("taken > 3 * size").isEmpty()
