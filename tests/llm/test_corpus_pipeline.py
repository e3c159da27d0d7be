from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_sharding import assert_balanced, assert_contiguous_slots
from tests.support import assert_same_rows, collect_rows
from tieout.llm.jaccard import SimilarityConfig
from tieout.llm.tables import read_corpus
from tieout.workspace import stage


def run_stages(spark, docs, data_dir):
    outputs = [docs]
    for _, apply_stage in corpus_pipeline.STAGES:
        outputs.append(stage(apply_stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


def test_each_stage_processes_previous_stage_output(spark, small_sample_dir):
    outputs = run_stages(spark, read_corpus(spark, small_sample_dir), small_sample_dir)
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_rows(docs.select("doc_id", "text", "source")) for docs in outputs
    )

    labels = collect_rows(
        read_corpus(spark, small_sample_dir, "labels").select("doc_id", "quality")
    )
    assert sum(
        quality != any(row[0] == doc_id for row in filtered)
        for doc_id, quality in labels
    ) <= 0.03 * len(labels)
    component_ids = {
        component
        for *_, component in brute_force_components(filtered, SimilarityConfig(5, 0.8))
    }
    assert_same_rows(deduplicated, [row for row in filtered if row[0] in component_ids])
    items = collect_rows(read_corpus(spark, small_sample_dir, "benchmark"))
    assert_same_rows(
        decontaminated,
        [
            row
            for row in deduplicated
            if not brute_force_contamination(row[1], items, window=10)[1]
        ],
    )
    assert len(decontaminated) < len(deduplicated) < len(filtered)
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert_same_rows(sharded, mixed)
    assert_balanced(outputs[-1], 16, tolerance=0.5)
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, small_sample_dir)),
        collect_rows(outputs[-1]),
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (9006, "Long text, " * 200_000, "long")], []],
    ids=["odd", "empty"],
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, small_sample_dir, rows
):
    docs = add_conflicting_columns(
        create_documents_df(spark, rows),
        "score",
        "component_id",
        "n_hit",
        "copies",
        "shard",
    )
    outputs = run_stages(spark, docs, small_sample_dir)
    assert_same_rows(
        collect_rows(outputs[3].select("doc_id", "text", "source")), set(rows)
    )
    assert_contiguous_slots(outputs[-1])
