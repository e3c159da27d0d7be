"""Tests for orphan matching and customer grouping against brute-force reference results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.portfolios import create_table_df
from tests.support import assert_same_rows, collect_rows
from tieout import read_tables
from tieout.matching import split_booking_match
from tieout.matching.orphans import find_orphans
from tieout.matching.splits import match_groups
from tieout.operators import pairing
from tieout.operators.components import connected_components
from tieout.operators.frames import create_literal_df
from tieout.operators.kernels import pair_sorted_items
from tieout.operators.nearest import find_nearest, aggregate_points
from tieout.operators.sums import find_pair_sums
from tieout.sources.schemas import LEDGER, ORIGINATION

MAX_GAP, MAX_LAG = 4, 2
ITEM_SCHEMA = "g int, is_left boolean, id bigint, day int, cents bigint"


def find_candidate_pairs(items, max_gap=MAX_GAP):
    """Return all pairs within the amount and date tolerances, smallest amount gap first.

    Each pair is (gap, group, left id, day, cents, right id, day, cents).
    """
    return sorted(
        (abs(left[4] - right[4]), left[0], *left[2:], *right[2:])
        for left, right in product(items, items)
        if left[0] == right[0] and left[1] and not right[1]
        if abs(left[4] - right[4]) <= max_gap and 0 <= right[3] - left[3] <= MAX_LAG
    )


def match_greedily(items):
    matched_items, matches = set(), []
    for _, group, *pair_fields in find_candidate_pairs(items):
        pair_items = {(group, True, *pair_fields[:3]), (group, False, *pair_fields[3:])}
        if not pair_items & matched_items:
            matched_items |= pair_items
            matches.append((group, *pair_fields))
    return matches


def generate_random_items(seed, count, groups=(0, 0, 0, 1, 2)):
    rng = random.Random(seed)
    field_choices = (groups, (True, False), range(9), range(-3, 5), range(-14, 25))
    return sorted({tuple(map(rng.choice, field_choices)) for _ in range(count)})


def run_matching_task(items, is_skewed, slice_rows):
    rows = [
        (group, is_skewed, *item)
        for group, *item in sorted(items, key=lambda item: (item[0], item[4]))
    ]
    batches = pair_sorted_items(
        [pd.DataFrame(rows[:7]), pd.DataFrame(rows[7:])], MAX_GAP, MAX_LAG, slice_rows
    )
    return [
        pair for batch in batches for pair in batch.itertuples(index=False, name=None)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(seed=st.integers(), count=st.integers(0, 90), slice_rows=st.integers(1, 40))
def test_task_is_exact_for_full_groups_and_has_no_false_matches_for_slices(
    seed, count, slice_rows
):
    items = generate_random_items(seed, count)
    expected = match_greedily(items)
    assert sorted(run_matching_task(items, False, 100)) == sorted(expected)
    assert set(run_matching_task(items, True, slice_rows)) <= set(expected)


@pytest.mark.parametrize("max_gap", [0, MAX_GAP])
def test_find_nearest_returns_candidate_count_and_best_match(strained_spark, max_gap):
    items = generate_random_items(5, 300)
    items_df = create_literal_df(strained_spark, items, ITEM_SCHEMA)
    probes, targets = (
        aggregate_points(items_df.where(side), ["g"])
        for side in ("is_left", "not is_left")
    )

    candidates_by_probe = defaultdict(set)
    for gap, group, _, day, cents, *target in find_candidate_pairs(items, max_gap):
        candidates_by_probe[group, day, cents].add((gap, *target))

    result = find_nearest(probes, targets, ["g"], max_gap, (0, MAX_LAG)).select(
        "g", "day", "cents", "num_in_reach", "best.*"
    )
    assert_same_rows(
        collect_rows(result),
        [
            (*probe, len(candidates), *min(candidates))
            for probe, candidates in candidates_by_probe.items()
        ],
    )


def test_skewed_groups_are_paired_exactly(strained_spark):
    items = generate_random_items(8, 110)
    pairs = pairing.pair_closest(
        create_literal_df(strained_spark, items, ITEM_SCHEMA), ["g"], MAX_GAP, MAX_LAG
    )
    assert_same_rows(collect_rows(pairs), match_greedily(items))


def test_many_equal_loans_are_paired_in_one_iteration(strained_spark, monkeypatch):
    calls = []
    original_step = pairing._pair_mutual_choices
    monkeypatch.setattr(
        pairing,
        "_pair_mutual_choices",
        lambda *args: calls.append(1) or original_step(*args),
    )
    items = [(0, True, loan, 0, 10) for loan in range(60)] + [
        (0, False, loan, 1, 12) for loan in range(100, 150)
    ]

    pairs = pairing.pair_closest(
        create_literal_df(strained_spark, items, ITEM_SCHEMA), ["g"], MAX_GAP, MAX_LAG
    )

    assert_same_rows(collect_rows(pairs), match_greedily(items))
    assert len(calls) == 1


def test_groups_with_single_item_on_one_side_skip_python_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "_pair_in_tasks", None)
    many_side_items = [
        (group, group % 2 == 0, *item)
        for group, _, *item in generate_random_items(3, 400, range(40))
    ]
    items = sorted(
        {*many_side_items, *((group, group % 2 == 1, 0, 1, 5) for group in range(40))}
    )
    pairs = pairing.pair_closest(
        create_literal_df(spark, items, ITEM_SCHEMA), ["g"], MAX_GAP, MAX_LAG
    )
    assert_same_rows(collect_rows(pairs), match_greedily(items))
    assert pairs.count() > 10


def test_connected_components_of_long_chain_star_and_cycle(strained_spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, node) for node in range(200, 260)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    edges_df = create_literal_df(
        strained_spark,
        [*edges, *edges[:5], (999, 999), (None, 5)],
        "a bigint, b bigint",
    )
    expected = [
        (node, node // 100 * 100)
        for node in (*range(100), *range(200, 260), 300, 301, 302)
    ]
    assert_same_rows(collect_rows(connected_components(edges_df, "a", "b")), expected)


def test_matches_split_and_merged_bookings(spark):
    approvals = [
        (10, 1, "2024-01-01", 90_000),
        (20, 2, "2024-01-01", 40_000),
        (21, 2, "2024-01-01", 25_000),
        (30, 3, "2024-01-01", 10_000),
        (31, 3, "2024-01-01", 70_000),
        (40, 4, "2024-01-01", 5_000),
        (50, 5, "2024-01-01", 30_000),
        (60, 6, "2024-01-01", 30_000),
        (61, 6, "2024-01-02", 30_400),
        (70, None, "2024-01-01", 30_000),
        (80, 8, "2024-01-01", 50_000),
        (90, 9, "2024-01-01", 12_000),
        (91, 9, "2024-01-08", 21_000),
        (92, 9, "2024-01-20", 77_000),
        (100, 10, "2024-01-01", 1_500 * sum(range(1, 21))),
        (130, 13, "2024-01-01", 50_000),
    ]
    entries = [
        # Three partial bookings across two days, one of them duplicated.
        (11, 1, "2024-01-02", 20_000),
        (11, 1, "2024-01-02", 20_000),
        (11, 1, "2024-01-09", 30_000),
        (11, 1, "2024-01-09", 40_000),
        (11, 1, None, 7_000),
        (22, 2, "2024-01-05", 65_100),
        (32, 3, "2024-01-03", 35_000),
        (33, 3, "2024-01-03", 45_000),
        # An exact match, plus an unrelated entry that would keep the total within the tolerance.
        (41, 4, "2024-01-02", 5_000),
        (42, 4, "2024-01-02", 300),
        # Booked after the matching window.
        (51, 5, "2024-03-01", 10_000),
        (51, 5, "2024-03-01", 20_000),
        # Two approvals are candidates for these entries; the closer one is matched.
        (62, 6, "2024-01-03", 10_000),
        (62, 6, "2024-01-03", 20_300),
        (71, None, "2024-01-02", 10_000),
        (71, None, "2024-01-02", 20_000),
        # An unrelated entry, followed by partial bookings with different loan IDs and dates.
        (81, 8, "2024-01-02", 9_000),
        (82, 8, "2024-01-11", 18_000),
        (83, 8, "2024-01-29", 32_000),
        (93, 9, "2024-01-25", 33_000),
        *((100 + day, 10, f"2024-01-{day:02d}", 1_500 * day) for day in range(1, 21)),
        # Unrelated entries whose sum differs from the approval by one cent.
        (131, 13, "2024-01-11", 18_000),
        (132, 13, "2024-01-29", "32000.01"),
    ]
    matches = match_groups(
        create_table_df(spark, ORIGINATION, [(*row, "A") for row in approvals]),
        create_table_df(spark, LEDGER, [(*row, "Sur") for row in entries]),
    )
    assert_same_rows(
        collect_rows(
            matches.where("status = 'matched'").select(
                "match_id", "match_kind", "loanid", "difference"
            )
        ),
        [
            *(
                ("1/10/2024-01-01/90000.00", "split", loan, 0)
                for loan in (10, 11, 11, 11)
            ),
            *(
                ("2/20/2024-01-01/40000.00", "merged", loan, -100)
                for loan in (20, 21, 22)
            ),
            *(
                ("3/30/2024-01-01/10000.00", "regrouped", loan, 0)
                for loan in (30, 31, 32, 33)
            ),
            *(
                ("6/61/2024-01-02/30400.00", "split", loan, 100)
                for loan in (61, 62, 62)
            ),
            *(("8/80/2024-01-01/50000.00", "split", loan, 0) for loan in (80, 82, 83)),
            *(("9/90/2024-01-01/12000.00", "merged", loan, 0) for loan in (90, 91, 93)),
            *(
                ("10/100/2024-01-01/315000.00", "split", loan, 0)
                for loan in range(100, 121)
            ),
        ],
    )


def get_match_statuses(spark, approvals, entries, **options):
    """Run match_groups on synthetic orphans given as (loan, customer, day of January, amount) tuples."""
    origination, ledger = (
        create_table_df(
            spark,
            table,
            [(*key, f"2024-01-{day:02d}", amount, None) for *key, day, amount in rows],
        )
        for table, rows in ((ORIGINATION, approvals), (LEDGER, entries))
    )
    return match_groups(origination, ledger, **options)


def test_matches_identical_parts_and_parts_among_unrelated_entries(spark):
    approvals = [
        (10, 1, 1, 10_000),
        (20, 2, 1, 50_000),
        (30, 3, 1, 50_000),
        (50, 5, 1, 9_000),
        (60, 6, 1, 8_000),
    ]
    approvals += [
        (40, 4, 1, 18_000),
        (41, 4, 2, 7_777),
        (42, 4, 3, 32_000),
        (70, 7, 9, 50_000),
    ]
    entries = [
        *[(11, 1, 2, 5_000)] * 2,
        *[(21, 2, 2, 18_000), (22, 2, 9, 7_777), (23, 2, 31, 32_000)],
        *[(31, 3, 2, 18_000), (32, 3, 2, 7_777), (33, 3, 2, 32_000)],
        (43, 4, 5, 50_000),
        *[(51, 5, 2, 9_000)] * 2,
        # One of the partial bookings predates the loan's disbursement.
        *[(71, 7, 8, 18_000), (72, 7, 10, 7_777), (73, 7, 11, 32_000)],
    ]
    actual = collect_rows(
        get_match_statuses(spark, approvals, entries).select(
            "loanid", "status", "match_kind", "copies_matched"
        )
    )
    assert_same_rows(
        actual,
        [
            (11, "matched", "split", 2),
            *((loan, "matched", "split", 1) for loan in (10, 20, 21, 23, 30, 31, 33)),
            *((loan, "matched", "merged", 1) for loan in (40, 42, 43)),
            *((loan, "paired", None, 1) for loan in (50, 51)),
            *(
                (loan, "unmatched", None, 0)
                for loan in (22, 32, 41, 60, 70, 71, 72, 73)
            ),
        ],
    )


def test_split_entries_are_allocated_across_equal_loans_regardless_of_candidate_limit(
    spark,
):
    approvals = [(loan, 1, 1, 50_000) for loan in range(4)]
    entries = [
        (100 + i, 1, 2, amount)
        for i, amount in enumerate([18_000, 32_000] * 4 + [7_777])
    ]
    for max_candidates in (9, 8):
        result = get_match_statuses(
            spark, approvals, entries, max_in_reach=max_candidates
        )
        assert dict(collect_rows(result.groupBy("status").count())) == {
            "matched": 12,
            "unmatched": 1,
        }


def test_high_volume_customer_is_matched_and_ambiguous_only_with_multiple_pairs(spark):
    approvals = [
        (10, 1, 1, 50_000),
        (20, 1, 1, 300_000),
        (30, 1, 1, 700_000),
        (40, 1, 1, 83_000),
        (50, 1, 1, 15_554),
    ]
    entries = [
        *[(11, 1, 2, 18_000), (12, 1, 9, 7_777), (13, 1, 31, 32_000)],
        *[
            (21, 1, 2, 110_000),
            (22, 1, 9, 190_000),
            (23, 1, 2, 120_000),
            (24, 1, 9, 180_000),
        ],
        # The last entry forms a second candidate pair only until the 18,000 entry is matched.
        *[(31, 1, 2, 333_000), (32, 1, 9, 367_000), (33, 1, 9, 682_000)],
        *[(41, 1, 2, 41_500), (42, 1, 9, 41_500)],
        (62, 2, 20, 50_000),
        *((1000 + i, 1, 5, 2_000_000 + i) for i in range(1001)),
    ]
    approvals += [
        (60, 2, 1, 18_000),
        (61, 2, 9, 32_000),
        *((3000 + i, 2, 5, 2_000_000 + i) for i in range(1001)),
    ]
    assert_same_rows(
        collect_rows(
            get_match_statuses(spark, approvals, entries)
            .where("status != 'unmatched'")
            .select("loanid", "status")
        ),
        [
            (20, "ambiguous"),
            *(
                (loan, "matched")
                for loan in (10, 11, 13, 30, 31, 32, 40, 41, 42, 60, 61, 62)
            ),
        ],
    )


def test_blockwise_pair_sums_match_brute_force(strained_spark):
    rng = random.Random(3)
    schema = "g string, day int, cents bigint, copies bigint"
    totals, parts = (
        [
            (
                rng.choice("ab"),
                rng.randint(-6, 9),
                rng.randint(-5, max_cents),
                rng.randint(1, 2),
            )
            for _ in range(250)
        ]
        for max_cents in (300, 150)
    )
    expected = set()
    for g, day, cents, _ in totals:
        candidates = [
            row[2]
            for row in parts
            if row[0] == g and 0 <= row[1] - day <= MAX_LAG
            for _ in range(row[3])
        ]
        if smaller_amounts := {
            min(pair)
            for pair in combinations(candidates, 2)
            if sum(pair) == cents and min(pair) > 0
        }:
            expected.add(
                (g, day, cents, min(smaller_amounts), len(smaller_amounts) > 1)
            )
    result = find_pair_sums(
        *(create_literal_df(strained_spark, rows, schema) for rows in (totals, parts)),
        ["g"],
        MAX_LAG,
    )
    assert {row[-1] for row in expected} == {False, True}
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_every_orphan_is_reported_once_and_match_totals_reconcile(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_rows = split_booking_match(spark, data_dir).collect()
    rows_by_match_id = defaultdict(list)
    for row in result_rows:
        rows_by_match_id[row.match_id].append(row)

    assert {row.status for row in rows_by_match_id.pop(None)} == {"unmatched"}
    assert any(row.status == "matched" for row in result_rows)
    assert len({row[:5] for row in result_rows}) == len(result_rows)
    assert (
        len(result_rows)
        == find_orphans(*read_tables(spark, data_dir, ORIGINATION, LEDGER)).count()
    )
    for rows in rows_by_match_id.values():
        approved, booked = (
            [
                row.amount
                for row in rows
                if row.source == source
                for _ in range(row.copies_matched)
            ]
            for source in (ORIGINATION, LEDGER)
        )
        assert all(1 <= row.copies_matched <= row.copies for row in rows)
        assert {row.status for row in rows} == {
            "matched" if len(approved + booked) > 2 else "paired"
        }
        assert (len(approved), len(booked)) == (
            rows[0].num_approvals,
            rows[0].num_entries,
        )
        assert (sum(approved), sum(booked)) == (
            rows[0].total_approved,
            rows[0].total_ledger,
        )
        assert abs(sum(approved) - sum(booked)) <= 1000
