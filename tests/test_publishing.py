"""Tests for the output and rerun behavior of publishing jobs."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.portfolios import (
    EDGE_CASE_CSV,
    RandomPortfolioGenerator,
    append_table_file,
    write_csv_files,
    write_tables,
)
from tests.support import (
    assert_meets_spec,
    assert_same_rows,
    list_data_files,
    query,
    collect_rows,
    crash_during_write,
)
from tieout import plans
from tieout.plans import audited
from tieout.sinks.files import publish_table
from tieout.sources.schemas import (
    DAILY_FEEDS,
    DAILY_LEDGER,
    DAILY_ORIGINATION,
    LEDGER,
    ORIGINATION,
    RISK,
)
from tieout.specs import load_spec_sql

RUN_DATES = RandomPortfolioGenerator.RUN_DATES


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_republishing_overwrites_table(
    spark, tmp_path, messy_dir, edge_dir, table_format
):
    table_name = f"loans_{table_format}"
    for data_dir in (messy_dir, edge_dir):
        plans.publish_enriched_table(
            spark, data_dir, str(tmp_path), table_name, table_format
        )

    assert_meets_spec(spark.table(table_name), "publish_enriched_table", edge_dir)
    assert {path.suffix for path in list_data_files(tmp_path / table_name)} == {
        f".{table_format}"
    }
    kpis = spark.read.json(str(tmp_path / "kpis_json")).first()
    assert (kpis.num_mismatches, kpis.num_anomalies) == (7, 0)


def test_failed_publish_preserves_existing_table(spark, tmp_path):
    def publish(files):
        return plans.publish_enriched_table(
            spark, write_csv_files(tmp_path / "in", files), f"{tmp_path}/out", "kept"
        )

    published = collect_rows(publish(EDGE_CASE_CSV))
    with pytest.raises(PySparkException, match="not a valid"):
        # Inject a synthetic row with a malformed amount.
        publish(EDGE_CASE_CSV | {LEDGER: EDGE_CASE_CSV[LEDGER] + "1,101,,12 EUR,Sur\n"})
    assert_same_rows(collect_rows(spark.table("kept")), published)


def test_new_rows_remain_readable_when_table_directory_overwrite_fails(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/numbers"
    original_save = DataFrameWriter.save

    def failing_save(writer, target, *args, **kwargs):
        failing_writer = (
            spark.range(1)
            .select(F.raise_error("stopped").cast("long").alias("id"))
            .write
        )
        original_save(
            failing_writer if target == path else writer, target, *args, **kwargs
        )

    publish_table(spark.range(2), "numbers", path)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(DataFrameWriter, "save", failing_save)
        publish_table(spark.range(3), "numbers", path)
    assert spark.table("numbers").count() == 3
    assert (
        publish_table(spark.range(4), "numbers", path).count()
        == spark.read.parquet(path).count()
        == 4
    )


def test_republishing_at_relative_path_supports_schema_and_format_changes(
    spark, tmp_path
):
    base_df = spark.range(2)
    extended_df = spark.range(3).withColumn("note", F.lit("new"))
    for df, table_format in [
        (base_df, "parquet"),
        (extended_df, "parquet"),
        (extended_df, "orc"),
        (extended_df.filter("id > 0"), "orc"),
    ]:
        published = publish_table(
            df, "changing", os.path.relpath(tmp_path / "changing"), table_format
        )
        assert_same_rows(collect_rows(published), collect_rows(df))
    assert [path.name for path in tmp_path.iterdir()] == ["changing"]


def test_audited_publish_always_serves_latest_valid_snapshot(
    spark, tmp_path, monkeypatch
):
    def append_daily_feeds(day, *row_counts):
        feed_values = ((1, None, 5000, "A"), (1, None, day, "Sur"), (0.1, 0.1, 1, 1))
        for table, row_count, values in zip(DAILY_FEEDS, row_counts, feed_values):
            append_table_file(
                tmp_path,
                table,
                [(date(2025, 3, day), loan, *values) for loan in range(row_count)],
            )

    def run_publish(day):
        audit_log = plans.daily_audited_publish(
            spark, str(tmp_path), f"{tmp_path}/out", date(2025, 3, day), "audited"
        )
        return sorted(
            collect_rows(
                audit_log.selectExpr(
                    "day(run_date)", "failed_feeds", "day(published_date)", "num_rows"
                )
            )
        )

    def get_published_counts():
        return collect_rows(spark.table("audited").groupBy(F.day("run_date")).count())

    for delivery in [
        (3, 10, 10, 0),
        (4, 10, 10, 10),
        (5, 11, 20, 8),
        (6, 11, 9, 10),
        (7, 11, 9, 10),
    ]:
        append_daily_feeds(*delivery)
    *_, audit_log = map(run_publish, (3, 4, 5, 6))
    assert audit_log == [
        (3, "riesgo", None, None),
        (4, "", 4, 10),
        (5, "contabilidad,riesgo", 4, 10),
        (6, "", 6, 11),
    ]

    files_before = list_data_files(tmp_path)
    assert (
        run_publish(4) == run_publish(6) == audit_log
        and list_data_files(tmp_path) == files_before
    )
    monkeypatch.setattr(
        audited,
        "enrich",
        lambda *_, **__: spark.range(1).select(F.raise_error("stopped").cast("int")),
    )
    with pytest.raises(PySparkException, match="stopped"):
        run_publish(7)
    assert run_publish(8)[4:] == [(8, "originacion,contabilidad,riesgo", 6, 11)]
    assert get_published_counts() == [(6, 11)]


def test_suspense_is_posted_once_and_reversed_in_original_cost_center(spark, tmp_path):
    def append_and_post(day, *entries):
        append_table_file(
            tmp_path,
            DAILY_ORIGINATION,
            [(date(2025, 3, day), loan, 1, None, 5000, "A") for loan, *_ in entries],
        )
        append_table_file(
            tmp_path,
            DAILY_LEDGER,
            [(date(2025, 3, day), loan, 1, None, *rest) for loan, *rest in entries],
        )
        journal = plans.suspense_journal(spark, str(tmp_path), f"{tmp_path}/out")
        return set(
            collect_rows(
                journal.selectExpr(
                    "day(run_date)",
                    "loanid",
                    "centrocosto",
                    "amount",
                    "suspense_balance",
                )
            )
        )

    initial_postings = append_and_post(
        3, (1, 1000, "Sur"), (1, 1000, "Sur"), (2, 4000, "Sur"), (3, 7000, None)
    )
    assert initial_postings == {(3, 1, "Sur", 4000, 4000), (3, 3, None, -2000, -2000)}
    adjustments = {
        (5, 1, "Sur", -4000, 0),
        (5, 1, "Este", 3000, 3000),
        (5, 3, None, 2000, 0),
    }
    assert append_and_post(5, (1, 2000, "Este")) == initial_postings | adjustments

    files_before = list_data_files(tmp_path / "out")
    assert (
        append_and_post(5, (1, 2000, "Este")) == initial_postings | adjustments
        and list_data_files(tmp_path / "out") == files_before
    )
    assert append_and_post(4, (1, 2000, "Este")) == initial_postings | {
        (4, *entry[1:]) for entry in adjustments
    }


def test_quality_gate_clears_quarantine_when_all_rows_are_valid(
    spark, tmp_path, edge_dir
):
    def get_row_counts():
        paths = (
            f"{tmp_path}/out/gated_loans/destination={name}"
            for name in ("published", "quarantine")
        )
        return [spark.read.parquet(path).count() for path in paths]

    plans.quality_gate_publish(spark, edge_dir, f"{tmp_path}/out")
    assert get_row_counts() == [5, 9]

    valid_tables = {
        ORIGINATION: [(1, 1, None, 9000, "A")],
        LEDGER: [(1, 1, None, 1, " ")],
        RISK: [(1, 0.1, 0.1, 1, 0)],
    }
    plans.quality_gate_publish(
        spark, write_tables(tmp_path / "sound", valid_tables), f"{tmp_path}/out"
    )
    assert get_row_counts() == [1, 0]


def test_snapshot_rerun_overwrites_only_target_partition(
    spark, tmp_path, messy_dir, empty_dir
):
    run_date, output_dir = RUN_DATES[2], str(tmp_path)

    def list_other_partition_files():
        return {
            path
            for path in list_data_files(tmp_path)
            if str(run_date) not in path.parent.name
        }

    all_rows = collect_rows(plans.daily_snapshot(spark, messy_dir, output_dir))
    files_before = list_other_partition_files()

    assert_same_rows(
        collect_rows(plans.daily_snapshot(spark, messy_dir, output_dir, run_date)),
        all_rows,
    )
    remaining_rows = collect_rows(
        plans.daily_snapshot(spark, empty_dir, output_dir, run_date)
    )
    assert_same_rows(remaining_rows, [row for row in all_rows if row[0] != run_date])
    assert len(remaining_rows) < len(all_rows)
    assert list_other_partition_files() == files_before


def test_daily_run_prunes_other_date_partitions(spark, tmp_path, messy_dir):
    for table in DAILY_FEEDS:
        path = tmp_path / f"{table}.parquet"
        spark.read.parquet(f"{messy_dir}/{table}.parquet").write.partitionBy(
            "run_date"
        ).parquet(str(path))
        # Add a deliberately corrupt partition for a later date, which fails the job if it is read.
        (path / "run_date=2030-01-01").mkdir()
        (path / "run_date=2030-01-01" / "part-0.parquet").write_text("not Parquet")

    run_date = RUN_DATES[1]
    expected = query(
        messy_dir,
        f"SELECT * FROM ({load_spec_sql('daily_snapshot')}) WHERE run_date = '{run_date}'",
    )
    assert_same_rows(
        collect_rows(plans.daily_snapshot(spark, str(tmp_path), run_date=run_date)),
        expected,
    )


def test_interrupted_backfill_resumes_with_unfinished_dates(spark, tmp_path, messy_dir):
    def backfill(**options):
        return plans.daily_backfill_restart(spark, messy_dir, str(tmp_path), **options)

    with crash_during_write("kpi_history", 1):
        backfill(first_date=RUN_DATES[1], dates_per_step=2)
    partial_result = backfill(last_date=date(2000, 1, 1))
    assert_same_rows(
        collect_rows(partial_result.select("run_date")), zip(RUN_DATES[1:3])
    )
    first_batch_files = list_data_files(tmp_path / "kpi_history" / "batch=0")

    assert_meets_spec(backfill(), "daily_backfill_restart", messy_dir)
    all_files = list_data_files(tmp_path)
    backfill()
    assert first_batch_files < all_files == list_data_files(tmp_path)
