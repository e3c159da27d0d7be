from __future__ import annotations

import re
from itertools import groupby

import duckdb
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tieout.llm.decontamination import (
    CONTAMINATION_SQL,
    benchmark_contamination,
    drop_contaminated,
    mark_contamination,
)
from tieout.operators.frames import create_literal_df

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    hit_runs = (
        list(positions)
        for is_hit, positions in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    )
    spans = [
        {"start": positions[0], "end": positions[-1] + 1} for positions in hit_runs
    ]
    return len(words), len(hit_positions), spans, sorted(map(str, matched_ids - {None}))


def assert_equals_brute_force(spark, rows, items, window=10):
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "words", "spans", "n_hit", "start", "width"
    )
    marked_df = mark_contamination(
        docs,
        add_conflicting_columns(create_benchmark_df(spark, items), "words"),
        window,
    )
    actual = collect_rows(
        marked_df.select(
            "doc_id", "text", "source", "n_words", "n_hit", "spans", "item_ids"
        )
    )
    assert_same_rows((row[:3] for row in actual), rows)
    assert [row[3:] for row in actual] == [
        brute_force_contamination(row[1], items, window) for row in actual
    ]
    return {row[0]: row[4] for row in actual}


def test_detects_ten_word_overlap_ignoring_ascii_case_and_punctuation(
    either_spark, rng
):
    texts = [
        "x ONE, two;three\nfour five_six seven (eight) nine... ten! x",
        "two three four five six seven eight nine ten x eleven",
        f"{BENCHMARK_TEXT} gap {BENCHMARK_TEXT} {BENCHMARK_TEXT}",
        f"{generate_text(rng, 100_000)} {BENCHMARK_TEXT}",
        "ÉTÉ fini",
        "été fini",
        "a nameless item",
    ]
    items = [
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT.upper()),
        (2, "été FINI"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
    ]
    hit_counts = assert_equals_brute_force(
        either_spark,
        [*make_document_rows(texts), *EDGE_CASE_ROWS],
        [*items, (5, "same row")],
    )
    assert [hit_counts[doc_id] for doc_id in range(len(texts))] == [
        10,
        0,
        36,
        12,
        0,
        2,
        1,
    ]


@pytest.mark.parametrize("window", [3, 10])
def test_finds_all_matches_with_frequent_hash_ties(either_spark, rng, window):
    def generate_repetitive_text(min_words, max_words):
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    items = [(item_id, generate_repetitive_text(7, 14)) for item_id in range(12)]
    assert_equals_brute_force(
        either_spark,
        make_document_rows(generate_repetitive_text(0, 60) for _ in range(150)),
        items,
        window,
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(either_spark):
    docs = add_conflicting_columns(
        create_documents_df(
            either_spark,
            [
                *EDGE_CASE_ROWS,
                (None, BENCHMARK_TEXT, "odd"),
                *[(9004, BENCHMARK_TEXT, None)] * 2,
            ],
        ),
        "n_hit",
    )
    decontaminated_df = drop_contaminated(
        docs, create_benchmark_df(either_spark, [(1, BENCHMARK_TEXT)])
    )
    assert decontaminated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(decontaminated_df.select("doc_id", "text", "source", "n_hit")),
        [(*r, "my n_hit") for r in EDGE_CASE_ROWS],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert_equals_brute_force(spark, EDGE_CASE_ROWS, [])
    assert_equals_brute_force(spark, [], [(1, BENCHMARK_TEXT)])


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(benchmark_contamination(spark, sample_dir)), expected)
