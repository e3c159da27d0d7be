"""Detect misspelled cost centres. Reports match labels exactly, so each variant appears as a separate centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.text import normalize_label
from tieout.operators.joins import lookup
from tieout.sources.schemas import LEDGER
from tieout.sources.tables import read_table
from tieout.workspace import stage


def find_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Map cost centre labels that differ only in case, accents or whitespace to their most frequent spelling."""
    spellings = stage(
        ledger.groupBy("centrocosto")
        .agg(
            F.count("*").alias("num_rows"), total("saldocontable").alias("total_ledger")
        )
        .withColumn("folded", normalize_label("centrocosto"))
    ).filter(F.isnotnull("folded"))
    most_common_first = F.struct(-F.col("num_rows"), "centrocosto")
    canonical = spellings.groupBy("folded").agg(
        F.min_by("centrocosto", most_common_first).alias("usual_spelling")
    )
    return (
        lookup(spellings, canonical, ["folded"])
        .filter(F.col("centrocosto") != F.col("usual_spelling"))
        .select("centrocosto", "usual_spelling", "num_rows", "total_ledger")
    )


def center_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the misspelled cost centres in the ledger, each with its canonical spelling and total balance."""
    return find_spelling_variants(read_table(spark, data_dir, LEDGER))
