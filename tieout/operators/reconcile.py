"""Core reconciliation: join two books, compare their amounts, and attach the risk system's metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, nan_to_null, or_zero
from tieout.functions.risk import PD_BUCKETS, pd_bucket, risk_weighted
from tieout.operators.frames import union_by_name
from tieout.operators.joins import (
    SALT_COLUMN,
    skew_join,
    equi_join,
    find_hot_keys,
    salted_join,
    with_salt,
)
from tieout.policy import TOLERANCE
from tieout.sources.schemas import LOAN_KEY

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def provenance(in_left: Column, in_right: Column) -> Column:
    """Return the merge indicator showing which books contain a row: ``both``, ``left_only`` or ``right_only``."""
    return (
        F.when(in_left & in_right, "both")
        .when(in_left, "left_only")
        .otherwise("right_only")
    )


def outer_join_books(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = LOAN_KEY,
    suffixes: tuple[str, str] = ("_orig", "_cont"),
    match_nulls: bool = True,
    join: Join = skew_join,
) -> DataFrame:
    """Full outer join two books on ``keys``, recording each row's provenance in ``_merge``.

    Duplicate keys fan out, and shared non-key columns get ``suffixes``. If ``match_nulls`` is false, a row
    with a null in any join key stays unmatched, as in SQL.
    """
    left, right = _suffix_shared_columns(
        nan_to_null(left), nan_to_null(right), keys, suffixes
    )
    # Any source column may be null, so each side needs an explicit presence flag.
    left = left.withColumn("_in_left", F.lit(True))
    right = right.withColumn("_in_right", F.lit(True))
    if match_nulls:
        joined = join(left, right, keys, "full")
    else:
        has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
        joined_non_null = join(
            left.filter(~has_null_key), right.filter(~has_null_key), keys, "full"
        )
        joined = union_by_name(
            joined_non_null, left.filter(has_null_key), right.filter(has_null_key)
        )
    return joined.withColumn(
        "_merge", provenance(F.col("_in_left"), F.col("_in_right"))
    ).drop("_in_left", "_in_right")


def compare_amounts(
    joined: DataFrame,
    tolerance: float = TOLERANCE,
    amounts: tuple[str, str] = ("importeaprobado", "saldocontable"),
) -> DataFrame:
    """Fill missing amounts with 0 and add ``difference``, ``abs_difference`` and ``mismatch``.

    A mismatch is a difference that strictly exceeds the tolerance. The same rule applies to unmatched rows, so
    a small loan missing from one book is not a mismatch.
    """
    left_amount, right_amount = (or_zero(name) for name in amounts)
    difference = left_amount - right_amount
    return joined.withColumns(
        {
            amounts[0]: left_amount,
            amounts[1]: right_amount,
            "difference": difference,
            "abs_difference": F.abs(difference),
            "mismatch": exceeds_tolerance(difference, tolerance),
        }
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    tolerance: float = TOLERANCE,
    *,
    keys: Sequence[str] = LOAN_KEY,
    amounts: tuple[str, str] = ("importeaprobado", "saldocontable"),
    suffixes: tuple[str, str] = ("_orig", "_cont"),
    match_nulls: bool = True,
    join: Join = skew_join,
) -> DataFrame:
    """Reconcile two books, by default origination against the ledger.

    ``amounts`` names the columns to compare after the join, including suffixes if the books share a column name.
    """
    return compare_amounts(
        outer_join_books(left, right, keys, suffixes, match_nulls, join),
        tolerance,
        amounts,
    )


def attach_risk(
    reconciled: DataFrame,
    risk: DataFrame,
    *,
    keys: Sequence[str] = ("loanid",),
    match_nulls: bool = True,
    join: Join = skew_join,
) -> DataFrame:
    """Left join the risk rows onto each loan. A loan with no risk rows gets nulls, and one with two appears twice.

    The default ``join`` scans the keys of ``reconciled`` first, so stage it if it is expensive to recompute.
    """
    risk = nan_to_null(risk if match_nulls else risk.dropna(subset=list(keys)))
    return join(
        *_suffix_shared_columns(reconciled, risk, keys, ("_x", "_y")), keys, "left"
    )


def with_pd_bucket(
    df: DataFrame, buckets: Mapping[str, float] = PD_BUCKETS
) -> DataFrame:
    return df.withColumn("pd_bucket", pd_bucket("pd", buckets))


def with_risk_score(df: DataFrame) -> DataFrame:
    """Add ``risk_mismatch_score``, the absolute difference weighted by the expected loss rate."""
    return df.withColumn("risk_mismatch_score", risk_weighted("abs_difference"))


def enrich(
    origination: DataFrame,
    ledger: DataFrame,
    risk: DataFrame,
    tolerance: float = TOLERANCE,
    *,
    within: Sequence[str] = (),
    match_nulls: bool = True,
) -> DataFrame:
    """Build the base dataset for all reports: both books reconciled, with risk metrics, PD bucket and risk score.

    The ``within`` columns, such as the run date of daily extracts, are added to the join keys.
    """
    risk_keys = ["loanid", *within]
    # Detect hot keys once for both joins. Risk rows that can never match must be excluded from the counts.
    joinable_risk = risk if match_nulls else risk.dropna(subset=risk_keys)
    hot_keys = find_hot_keys(
        risk_keys, origination, ledger, joinable_risk, paired_by=["clienteid"]
    )
    book_join = risk_join = equi_join
    if hot_keys is not None:
        hot_book_keys = hot_keys.filter("_first_join")
        hot_risk_keys = hot_keys.filter("not _first_join")
        origination = with_salt(origination)
        ledger = with_salt(ledger)
        book_join = partial(
            skew_join, counts=None if hot_book_keys.isEmpty() else hot_book_keys
        )
        risk_join = partial(salted_join, counts=hot_risk_keys)
    joined = outer_join_books(
        origination,
        ledger,
        [*LOAN_KEY, *within],
        match_nulls=match_nulls,
        join=book_join,
    )
    enriched = attach_risk(
        joined, risk, keys=risk_keys, match_nulls=match_nulls, join=risk_join
    )
    # Compute the differences last to keep those columns out of the risk join's shuffle.
    compared = compare_amounts(enriched, tolerance)
    risk_start = len(joined.columns)
    column_order = [
        *enriched.columns[:risk_start],
        "difference",
        "abs_difference",
        "mismatch",
        *enriched.columns[risk_start:],
    ]
    columns = (
        f"`{name}`"
        for name in dict.fromkeys(column_order)
        if not name.startswith(SALT_COLUMN)
    )
    return with_risk_score(with_pd_bucket(compared.select(*columns)))


def _suffix_shared_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    shared = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    shared -= {key.lower() for key in keys}

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name.lower() in shared}
        )

    return add_suffix(left, suffixes[0]), add_suffix(right, suffixes[1])
