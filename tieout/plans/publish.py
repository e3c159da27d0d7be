"""Jobs that publish the reconciled rows for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.checks import failure_reasons, quality_checks
from tieout.plans.full_run import write_kpis
from tieout.policy import TOLERANCE
from tieout.reports.kpis import kpis
from tieout.sinks.files import publish_table, write_tables_by_value
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import LOAN_KEY
from tieout.workspace import resolve_output_folder

ENRICHED_TABLE = "enriched_loans"
PUBLISHED, QUARANTINE = "published", "quarantine"


def publish_enriched_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = ENRICHED_TABLE,
    table_format: str = "parquet",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Publish the reconciled rows with risk metrics and PD buckets as a catalog table, and write their KPIs.

    Extra input columns are passed through. The table is stored at ``<output_dir>/<table>``.
    """
    folder = resolve_output_folder(spark, output_dir)
    enriched = read_enriched(spark, data_dir, tolerance).drop("risk_mismatch_score")
    published = publish_table(enriched, table, f"{folder}/{table}", table_format)
    write_kpis(kpis(published), folder)
    return published


def publish_or_quarantine(
    enriched: DataFrame, path: str, checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Write valid rows to ``destination=published`` and the rest, with ``reasons``, to ``destination=quarantine``.

    Each partition folder is a standalone table. A single write produces both, so every row lands in exactly one.
    """
    checked = enriched.withColumn(
        "reasons", failure_reasons(checks or quality_checks())
    ).withColumn(
        "destination", F.when(F.col("reasons") == "", PUBLISHED).otherwise(QUARANTINE)
    )
    return write_tables_by_value(checked, path, "destination", (PUBLISHED, QUARANTINE))


def quality_gate_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Publish only the reconciled rows that pass the quality checks, and quarantine the rest with failure reasons."""
    written = publish_or_quarantine(
        read_enriched(spark, data_dir, tolerance),
        f"{resolve_output_folder(spark, output_dir)}/gated_loans",
    )
    return written.select(
        *LOAN_KEY, "centrocosto", "difference", "destination", "reasons"
    )
