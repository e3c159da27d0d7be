"""Tests that incremental merges reach the same state regardless of batching, ordering, replays or restarts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.portfolios import (
    RandomPortfolioGenerator,
    append_table_file,
    create_table_df,
    write_tables,
)
from tests.support import (
    assert_meets_spec,
    assert_same_rows,
    list_data_files,
    collect_rows,
    count_rows_read,
    crash_during_write,
)
from tieout import plans, quality, read_table, read_tables
from tieout.plans.ledger_feed import StoredLedger, StoredReconciliation
from tieout.plans.risk_history import RiskHistory
from tieout.sources.schemas import (
    DAILY_LEDGER,
    DAILY_RISK,
    LEDGER,
    LEDGER_CHANGES,
    ORIGINATION,
)

RUN_DATES = RandomPortfolioGenerator.RUN_DATES


def change(change_id, op, loan, balance, changed_on, received_on="2025-06-01"):
    return (
        change_id,
        op,
        loan,
        1,
        None,
        balance,
        "Sur",
        f"{changed_on} 00:00:00",
        f"{received_on} 00:00:00",
    )


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(spark, tmp_path):
    table = StoredLedger(spark, str(tmp_path))
    table.open(
        create_table_df(
            spark, LEDGER, [(loan, 1, None, 5, "Sur") for loan in (1, 1, 2, 3, 3)]
        )
    )
    newer = [
        change(1, "upsert", 1, None, "2025-05-02"),
        change(2, "delete", 2, None, "2025-05-02"),
    ]
    older = [
        change(3, "upsert", 1, 70, "2025-05-01"),
        change(4, "upsert", 2, 80, "2025-05-01"),
    ]
    for batch in (newer, older, newer):
        table.merge(create_table_df(spark, LEDGER_CHANGES, batch))

    current = table.read().select("loanid", "saldocontable", "change_id")
    assert_same_rows(collect_rows(current), [(1, None, 1), (3, 5, None), (3, 5, None)])
    assert spark.read.parquet(f"{tmp_path}/changes").filter("batch > 1").isEmpty()


def test_merge_reconciles_only_changed_keys(spark, tmp_path):
    origination = create_table_df(
        spark, ORIGINATION, [(loan, 1, None, 5000, "A") for loan in (1, 2)]
    )
    table = StoredReconciliation(spark, str(tmp_path), origination)
    table.open(
        create_table_df(
            spark, LEDGER, [(loan, 1, None, 5000, "Sur") for loan in (1, 2, 3)]
        )
    )
    table.merge(
        create_table_df(
            spark,
            LEDGER_CHANGES,
            [change(loan, "delete", loan, None, "2025-05-02") for loan in (2, 3)],
        )
    )
    table.merge(
        create_table_df(
            spark,
            LEDGER_CHANGES,
            [change(9 + loan, "upsert", loan, 1, "2025-05-01") for loan in (2, 3)],
        )
    )

    current = table.read().select("loanid", "_merge", "mismatch")
    assert_same_rows(
        collect_rows(current), [(1, "both", False), (2, "left_only", True)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/changes")
        .filter("batch > 0 and loanid = 1")
        .isEmpty()
    )


def test_source_tables_and_change_feed_are_not_rescanned_per_period(spark, tmp_path):
    session, loans = spark.newSession(), range(5000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    origination = create_table_df(
        session, ORIGINATION, [(loan, 1, None, 5000, "A") for loan in loans]
    )
    table = StoredReconciliation(session, f"{tmp_path}/out", origination)
    table.open(
        create_table_df(
            session, LEDGER, [(loan, 1, None, 5000, "Sur") for loan in loans]
        )
    )
    days = [f"2025-0{month}-01" for month in (1, 2, 3, 4)]
    append_table_file(
        tmp_path,
        LEDGER_CHANGES,
        [change(n, "upsert", n % 5, n, days[n % 4], days[n % 4]) for n in loans],
    )

    # Expect one scan of the feed, two of the approvals (hot key detection and lookup),
    # and none of the unchanged rows from the initial load.
    assert (
        3 * len(loans)
        <= count_rows_read(session, lambda: table.follow(str(tmp_path)))
        < 3.1 * len(loans)
    )
    assert len(list(tmp_path.glob("out/changes/batch=*"))) == 5


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_each_period_stores_only_changes_that_supersede_prior_state(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    origination = create_table_df(
        spark,
        ORIGINATION,
        [(loan, 1, None, 5000, "A") for loan in (*[None] * 20, 1, 1)],
    )
    table = StoredReconciliation(spark, str(tmp_path), origination)
    table.open(
        create_table_df(
            spark, LEDGER, [(loan, 1, None, 5, "Sur") for loan in (None, 1, 1)]
        )
    )
    table.catch_up(create_table_df(spark, LEDGER_CHANGES, []))
    table.catch_up(
        create_table_df(
            spark,
            LEDGER_CHANGES,
            [change(1, "upsert", 1, 10, "2025-01-20", "2025-01-31")],
        )
    )
    feed = [
        *[change(2, "upsert", None, 20, "2025-02-05", "2025-02-28")] * 2,
        change(3, "upsert", 1, 30, "2025-01-10", "2025-02-28"),
        change(4, "upsert", None, 40, "2025-02-01", "2025-03-01"),
        change(5, "upsert", 1, None, "2025-01-20", "2025-03-01"),
        change(6, "delete", None, None, "2025-04-01", "2025-04-01"),
        change(7, "upsert", 2, 70, "2025-04-01", "2025-04-01"),
        change(8, "upsert", 2, 80, "2025-05-01", "2025-05-01"),
    ]
    received_at_with_null = F.when(F.col("change_id") != 8, F.col("received_at"))
    table.catch_up(
        create_table_df(spark, LEDGER_CHANGES, feed).withColumn(
            "received_at", received_at_with_null
        )
    )

    stored = spark.read.parquet(f"{tmp_path}/changes").filter(
        "batch > 0 and not _cleared"
    )
    assert_same_rows(
        collect_rows(
            stored.groupBy("batch", "loanid", "saldocontable", "_merge").count()
        ),
        [
            (1, 1, 10, "both", 2),
            (2, None, 20, "both", 20),
            (3, 1, 0, "both", 2),
            (4, None, 0, "left_only", 20),
            (4, 2, 70, "right_only", 1),
        ],
    )


def test_merge_is_idempotent_and_order_independent(
    bucketing_spark, tmp_path, messy_dir
):
    spark = bucketing_spark
    origination, ledger, feed = read_tables(
        spark, messy_dir, ORIGINATION, LEDGER, LEDGER_CHANGES
    )
    ledger_table = StoredLedger(spark, f"{tmp_path}/a")
    reconciliation_table = StoredReconciliation(spark, f"{tmp_path}/b", origination)
    for table in (ledger_table, reconciliation_table):
        table.open(ledger)
        for batch_id in (2, 0, 2, 1):
            table.merge(feed.filter(F.col("change_id") % 3 == batch_id))

    assert_meets_spec(
        ledger_table.read().drop("changed_at", "received_at"),
        "ledger_upsert",
        messy_dir,
    )
    result = reconciliation_table.read().drop("change_id", "changed_at", "received_at")
    assert_meets_spec(result, "incremental_reconciliation", messy_dir)


@pytest.mark.parametrize("job", [plans.ledger_upsert, plans.incremental_reconciliation])
def test_merges_late_arriving_file_for_earlier_period(spark, tmp_path, job):
    source_tables = {
        ORIGINATION: [(1, 1, None, 5000, "A")],
        LEDGER: [(loan, 1, None, 5000, "Sur") for loan in (1, 2)],
    }
    data_dir = write_tables(tmp_path / "in put", source_tables)

    def append_and_run(loan, balance, timestamp):
        append_table_file(
            tmp_path / "in put",
            LEDGER_CHANGES,
            [(loan, "upsert", loan, 1, None, balance, "Sur", timestamp, timestamp)],
        )
        return job(spark, data_dir, f"{tmp_path}/out")

    append_and_run(1, 70, "2025-05-01 00:01:00")
    resumed = append_and_run(2, 99, "2025-04-30 23:59:00")
    assert_same_rows(
        collect_rows(resumed.select("loanid", "saldocontable")), [(1, 70), (2, 99)]
    )
    assert_same_rows(collect_rows(resumed), collect_rows(job(spark, data_dir)))

    files_before = list_data_files(tmp_path / "out")
    job(spark, data_dir, f"{tmp_path}/out")
    assert list_data_files(tmp_path / "out") == files_before


def test_hll_sketch_covers_all_partial_deliveries_for_a_date(spark, tmp_path):
    def append_and_run(day, loans):
        append_table_file(
            tmp_path,
            DAILY_LEDGER,
            [(f"2025-03-{day}", loan, 1, None, 5, "Sur") for loan in loans],
        )
        return quality.approx_distinct_loans(spark, str(tmp_path), f"{tmp_path}/out")

    append_and_run(20, range(10))
    append_and_run(21, range(95, 105))
    resumed = append_and_run(20, range(10, 100))
    counts = resumed.selectExpr("day(run_date)", "num_rows", "loans", "loans_to_date")
    assert_same_rows(collect_rows(counts), [(20, 100, 100, 100), (21, 10, 10, 105)])
    assert_same_rows(
        collect_rows(resumed),
        collect_rows(quality.approx_distinct_loans(spark, str(tmp_path))),
    )
    assert spark.read.parquet(f"{tmp_path}/out/distinct_sketches/changes").count() == 3


def test_incremental_reconciliation_resumes_after_crash(
    spark, tmp_path, small_sample_dir
):
    with crash_during_write("changes", 3):
        plans.incremental_reconciliation(spark, small_sample_dir, str(tmp_path))
    initial_files = list_data_files(
        tmp_path / "current_reconciliation" / "changes" / "batch=0"
    )

    result = plans.incremental_reconciliation(
        spark, small_sample_dir, str(tmp_path), period="quarter"
    )
    assert_meets_spec(result, "incremental_reconciliation", small_sample_dir)
    assert initial_files < list_data_files(tmp_path)


@pytest.mark.parametrize(
    "deliveries",
    [[[0], [1, 2], [3], [4, 5]], [[1, 4], [5], [0, 2], [3]]],
    ids=["timely", "late"],
)
def test_risk_history_merges_incrementally_and_idempotently(
    spark, tmp_path, messy_dir, deliveries
):
    extracts = read_table(spark, messy_dir, DAILY_RISK)
    history = RiskHistory(spark, str(tmp_path))
    for date_indices in deliveries:
        history.merge(
            extracts.filter(
                F.col("run_date").isin([RUN_DATES[i] for i in date_indices])
            )
        )
    assert_meets_spec(history.read(), "risk_history_merge", messy_dir)

    files_before = list_data_files(tmp_path)
    history.merge(extracts)
    assert list_data_files(tmp_path) == files_before


def test_risk_history_as_of_lookup_reflects_only_committed_merges(spark, tmp_path):
    def create_extract(day, *ratings):
        return create_table_df(
            spark,
            DAILY_RISK,
            [(date(2025, 3, day), loan, pd, 0.5, 1, 1) for loan, pd in ratings],
        )

    def get_ratings_as_of(day):
        return sorted(
            collect_rows(history.as_of(date(2025, 3, day)).select("loanid", "pd"))
        )

    history = RiskHistory(spark, str(tmp_path))
    history.merge(create_extract(21, (1, 0.1), (2, 0.2), (3, 0.3)))
    with crash_during_write("merged_dates", 1):
        history.merge(create_extract(24, (1, 0.1), (2, 0.9)))
    assert get_ratings_as_of(24) == [(1, 0.1), (2, 0.2), (3, 0.3)]

    history.merge(create_extract(24, (1, 0.1), (2, 0.9)))
    assert (
        get_ratings_as_of(20),
        len(get_ratings_as_of(23)),
        get_ratings_as_of(24),
    ) == ([], 3, [(1, 0.1), (2, 0.9)])
    assert (
        spark.read.parquet(f"{tmp_path}/versions/changes")
        .filter("batch = 1 and loanid = 1")
        .isEmpty()
    )
