from __future__ import annotations

from collections import Counter, defaultdict

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tieout.llm.quality_rules import (
    apply_quality_rules,
    evaluate_document_quality,
    add_text_statistics,
)
from tieout.llm.tables import read_corpus

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
RESULT_COLUMNS = [*STATISTIC_COLUMNS, "kept", "n_removed_lines", "n_removed_words"]


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def brute_force_quality_rules(rows):
    def normalise_line(line):
        return tuple(split_words(line.lower()))

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalise_line, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
            texts_by_host[host].add(text)
    for doc_id, text, host in rows:
        max_doc_frequency, lines, stats = (
            min(10, max(2, len(texts_by_host[host]) * 0.1)),
            (text or "").split("\n"),
            compute_expected_statistics(text or ""),
        )
        clean_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalise_line(line)]) <= max_doc_frequency
        ]
        n_removed_words = stats[0] - len(split_words(" ".join(clean_lines)))
        yield doc_id, *stats, not stats[-1] and 2 * n_removed_words <= stats[0], len(
            lines
        ) - len(clean_lines), n_removed_words, "\n".join(clean_lines)


def generate_distinct_words(n, prefix):
    return " ".join(f"{prefix}w{i}" for i in range(n))


def test_text_statistics_match_hand_computed_values(spark):
    cases = {
        "a b c d\na b c x\n \n \na b c d\r\na b c d": (16, 16, 0, 1, 15, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c A b c <é\U0001f600|#>": (7, 12, 4, 0, 0, True),
        generate_distinct_words(49, ""): (49, 137, 0, 0, 0, True),
        generate_distinct_words(50, ""): (50, 140, 0, 0, 0, False),
        "x " * 25 + generate_distinct_words(25, ""): (50, 90, 0, 0, 25, False),
        "x " * 26 + generate_distinct_words(25, ""): (51, 91, 0, 0, 26, True),
    }
    actual = collect_rows(
        add_text_statistics(
            create_documents_df(spark, make_document_rows(cases), partitions=1)
        ).select("text", *STATISTIC_COLUMNS)
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_removes_boilerplate_lines_and_rejects_mostly_boilerplate_documents(
    either_spark, rng
):
    boilerplate = generate_distinct_words(60, "shared")

    def make_host_rows(host, n_boilerplate_docs, n_unique_words, n_other_docs=0):
        variants = (
            " " * n + (boilerplate.upper() if n % 2 else boilerplate)
            for n in range(n_boilerplate_docs)
        )
        texts = [
            f"{generate_distinct_words(n_unique_words, n)}\n\n{variant}"
            for n, variant in enumerate(variants)
        ]
        return [
            (None, text, host)
            for text in [
                *texts,
                *(generate_distinct_words(3, f"o{n}") for n in range(n_other_docs)),
            ]
        ]

    rows = [
        *make_host_rows("at the limit", 10, 59, n_other_docs=200),
        *make_host_rows("above the limit", 11, 59, n_other_docs=200),
        *make_host_rows("half is left", 11, 60, n_other_docs=200),
        *make_host_rows("a pair", 2, 59),
        *make_host_rows(None, 3, 59),
        *[(n, boilerplate, "copies") for n in range(40)],
        (1, generate_text(rng, 100_000), "long"),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(
        create_documents_df(either_spark, rows),
        "host",
        "line",
        "numbers",
        "clean_text",
        "kept",
        "n_words",
    )
    result = apply_quality_rules(docs)
    assert_same_rows(
        collect_rows(result.select("doc_id", *RESULT_COLUMNS, "clean_text")),
        brute_force_quality_rules(rows),
    )
    assert set(
        collect_rows(
            result.filter("n_words BETWEEN 60 AND 120").select(
                "source", "n_removed_words", "kept"
            )
        )
    ) == {
        ("at the limit", 0, True),
        ("above the limit", 60, False),
        ("half is left", 60, True),
        ("a pair", 0, True),
        (None, 60, False),
        ("copies", 0, True),
    }


def test_handles_empty_input(spark):
    assert collect_rows(apply_quality_rules(create_documents_df(spark, []))) == []


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus(spark, sample_dir).select("doc_id", "text", "source")
    )
    assert_same_rows(
        collect_rows(evaluate_document_quality(spark, sample_dir)),
        (row[:-1] for row in brute_force_quality_rules(rows)),
    )
