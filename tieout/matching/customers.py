"""Group customers linked by loans that were posted to the wrong customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.components import connected_components
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.sources.schemas import LEDGER, LOAN_KEY, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage


def group_linked_customers(origination: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each customer who shares a loan id with another customer, along with their connected component.

    Each loan's lowest customer id is its ``owner``. Linking the other customers to the owner yields the same
    components as linking all pairs, and counting loans by owner avoids double counting.
    """
    loan_customers = union_by_name(
        origination.select(*LOAN_KEY), ledger.select(*LOAN_KEY)
    ).dropna()
    loans = stage(
        loan_customers.groupBy("loanid").agg(
            F.min("clienteid").alias("owner"),
            (F.min("clienteid") != F.max("clienteid")).alias("is_shared"),
        )
    )
    edges = lookup(loan_customers, loans.filter("is_shared"), ["loanid"], "inner")
    members = stage(
        connected_components(edges, "clienteid", "owner").toDF("clienteid", "group_id")
    )

    loan_counts = loans.groupBy(F.col("owner").alias("clienteid")).count()
    group_stats = (
        members.join(loan_counts, "clienteid", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("num_customers"),
            F.sum("count").alias("num_distinct_loans"),
        )
    )
    return lookup(members, group_stats, ["group_id"])


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared loan ids, so that each chain of misposted loans is one case."""
    return group_linked_customers(*read_tables(spark, data_dir, ORIGINATION, LEDGER))
