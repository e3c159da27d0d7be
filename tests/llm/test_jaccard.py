from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tieout.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    find_near_duplicate_components,
)
from tieout.llm.shingles import count_shared_shingles, compute_shingle_sets
from tieout.llm.tables import read_corpus


def build_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(rows, similarity):
    shingle_sets = [build_shingles(text, similarity.width) for _, text, _ in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and min(len(a), len(b)) >= similarity.threshold * max(len(a), len(b)) - 1
        ):
            if len(a & b) >= similarity.ratio * len(a | b):
                yield i, j, len(a & b) / len(a | b)


def brute_force_components(rows, similarity):
    components = [{index} for index in range(len(rows))]
    for i, j, _ in brute_force_links(rows, similarity):
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    for (doc_id, text, _), component in zip(rows, components):
        yield doc_id, len(build_shingles(text, similarity.width)), min(
            {rows[index][0] for index in component} - {None}, default=None
        )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicate_corpus(rng):
    """Generate near duplicates around the threshold, an edit chain, exact duplicates, a shared passage and short texts."""
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)),
        *edit_chain,
        *[base_text.upper()] * 20,
        *(f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)),
    ]
    rng.shuffle(texts)
    return make_document_rows(texts)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("abAB \n", max_size=30), min_size=2, max_size=8), st.integers(1, 4)
)
def test_shingle_counts_and_overlaps_match_brute_force(texts, width):
    shingle_sets = [build_shingles(text, width) for text in texts]
    sizes, overlaps = count_shared_shingles(
        pa.array(texts), width, slice(0, 1), slice(1, len(texts))
    )
    assert (
        sizes.tolist()
        == list(map(len, shingle_sets))
        == list(map(len, compute_shingle_sets(pa.array(texts), width)))
    )
    assert overlaps.tolist() == [
        [len(shingle_sets[0] & other) for other in shingle_sets[1:]]
    ]


def test_overlap_counts_combine_sparse_and_dense_columns(rng):
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(40))
        for _ in range(200)
    ]
    shingle_sets = [build_shingles(text, 1) for text in texts]
    _, overlaps = count_shared_shingles(
        pa.array(texts), 1, slice(0, 90), slice(90, 200)
    )
    assert np.array_equal(
        overlaps, [[len(a & b) for b in shingle_sets[90:]] for a in shingle_sets[:90]]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(3, 0.9, block_bytes=4000),
        SimilarityConfig(5, 0.8, block_bytes=9000),
    ],
)
def test_components_match_brute_force_across_block_sizes(either_spark, rng, similarity):
    rows = [*generate_near_duplicate_corpus(rng), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        create_documents_df(either_spark, rows),
        "node",
        "group",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(
        collect_rows(find_near_duplicate_components(docs, similarity)),
        brute_force_components(rows, similarity),
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, block_bytes=9000),
        SimilarityConfig(2, 0.5),
        SimilarityConfig(3, 1.0),
    ],
)
def test_jaccard_join_finds_all_similar_pairs(spark, rng, similarity):
    rows = generate_near_duplicate_corpus(rng)
    members, links = jaccard_join(create_documents_df(spark, rows), similarity)
    nodes = dict(collect_rows(members.select("doc_id", "node")))
    pairs = list(brute_force_links(rows, similarity))
    assert sum(n * (n - 1) // 2 for n in Counter(nodes.values()).values()) == sum(
        jaccard == 1 for *_, jaccard in pairs
    )
    assert_same_rows(
        collect_rows(links),
        {
            (*sorted((nodes[a], nodes[b])), jaccard)
            for a, b, jaccard in pairs
            if jaccard < 1
        },
    )


def test_matches_pairs_at_exact_threshold_and_very_long_texts(spark, rng):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    long_text = generate_text(rng, 300_000)
    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    docs = create_documents_df(
        spark,
        make_document_rows(
            [
                *texts,
                f"{long_text[: len(long_text) // 2]} {generate_text(rng, 150_000)}",
                "É x",
                "é x",
            ]
        ),
    )
    components_df = (
        find_near_duplicate_components(docs, SimilarityConfig(3, 0.9))
        .orderBy("doc_id")
        .select("component_id")
    )
    assert [component for (component,) in collect_rows(components_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_deduplication_keeps_one_row_per_component(either_spark, rng):
    text = generate_text(rng, 200)
    duplicates = [
        (None, text, "a"),
        (7, text, "b"),
        (5, f"{text} more", "c"),
        (5, f"{text} more", "d"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(either_spark, [*duplicates, *EDGE_CASE_ROWS]),
        "component",
        "first",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text", "source")),
        {duplicates[2], *EDGE_CASE_ROWS},
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_rows(find_near_duplicate_components(create_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus(spark, sample_dir).select("doc_id", "text", "source")
    )
    assert_same_rows(
        collect_rows(jaccard_components(spark, sample_dir)),
        brute_force_components(rows, SimilarityConfig(3, 0.9)),
    )
