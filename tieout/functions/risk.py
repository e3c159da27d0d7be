"""Credit-risk expressions: probability of default (PD), loss given default (LGD) and derived metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, null_if_nan

# PD bucket labels and their inclusive upper bounds, in ascending order. The first bucket starts at 0, inclusive.
PD_BUCKETS = {"[0-1%]": 0.01, "(1-3%]": 0.03, "(3-7%]": 0.07, "(>7%)": 1.0}


def rate_or_zero(rate: Column | str) -> Column:
    return or_zero(null_if_nan(rate))


def is_valid_rate(col_name: str) -> Column:
    """Check that a rate is in [0, 1]. Filtering on this predicate also drops null and NaN."""
    return F.col(col_name).between(0.0, 1.0)


def valid_rate(col_name: str) -> Column:
    return F.when(is_valid_rate(col_name), F.col(col_name))


def pd_bucket(
    pd: Column | str = "pd", buckets: Mapping[str, float] = PD_BUCKETS
) -> Column:
    """Return the bucket label for a PD, or null if it is out of range. A missing PD is treated as 0."""
    value = rate_or_zero(pd)
    bucket = F.when(value < 0, F.lit(None))
    for label, upper_bound in buckets.items():
        bucket = bucket.when(value <= upper_bound, label)
    return bucket


def pd_bucket_position(
    label: Column | str = "pd_bucket", buckets: Mapping[str, float] = PD_BUCKETS
) -> Column:
    """Return a sort key for bucket labels, since their lexicographic order differs from their risk order."""
    label = F.col(label) if isinstance(label, str) else label
    return F.array_position(F.lit(list(buckets)), label)


def risk_weighted(amount: Column | str) -> Column:
    """Compute PD x LGD x amount, treating missing factors as 0. For an exposure this is the expected loss."""
    return rate_or_zero("pd") * rate_or_zero("lgd") * or_zero(amount).cast("double")
