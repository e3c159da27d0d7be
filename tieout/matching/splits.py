"""Match split or merged loan bookings by finding groups of orphans (unmatched records) with equal totals.

With many orphans, some subset sums to almost any amount, so a matching total alone is not enough evidence.
Matching runs in three passes, each on the rows the previous pass left unmatched:

1. Match *bundles*: any number of rows that share a loan id, a day, or both. Bundles are paired like single orphans,
   by total and earliest date, and the totals must agree within the tolerance.
2. Also bundle all of a customer's rows in a date range. This is weaker evidence, so the totals must
   match exactly.
3. Match any two rows within a booking window that sum exactly to one row on the opposite side, regardless of the
   rows between them, by looking up each row's complement amount. *Dense* rows, which have so many candidates that
   a sum may match by chance, are processed last and matched only if exactly one pair of amounts fits.

Identical rows may be equal parts of a split or duplicates of one part, so both interpretations are tried.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, from_cents, or_zero, integer_divide
from tieout.matching.orphans import (
    CUSTOMER_KEY,
    item_columns,
    find_orphans,
    tolerance_to_cents,
)
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup, filter_by_keys
from tieout.operators.pairing import ITEM_COLUMNS, pair_closest, explode_pairs
from tieout.operators.sums import find_pair_sums
from tieout.policy import BOOKING_DAYS, TOLERANCE
from tieout.sources.schemas import LEDGER, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import delete_staged, stage, stage_result

# This many rows yield half a million pair sums, so a coincidental match becomes likely.
MAX_CANDIDATE_ROWS = 1000

_SIDE_KEY = [*CUSTOMER_KEY, "is_left"]
_ORPHAN_KEY = [*_SIDE_KEY, *ITEM_COLUMNS]

# Grouping columns for each relation, from strongest to weakest. Bundle ids break ties, so they are
# prefixed with the letter to sort by strength.
_RELATION_KEYS = {
    "a": ("id", "day", "cents"),
    "b": ("id", "day"),
    "c": ("id",),
    "d": ("day",),
}
_SAME_DAY, _RUN_OF_DAYS, _ANY_TWO = "d", "e", "f"
# Id prefix for bundles whose total includes duplicate rows. It sorts last, so these bundles lose ties.
_ALL_COPIES_RELATION = "z"


def match_groups(
    origination: DataFrame,
    ledger: DataFrame,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
    max_in_reach: int = MAX_CANDIDATE_ROWS,
) -> DataFrame:
    """Return one row per distinct orphan, with its ``status`` and match. Each orphan is in at most one match.

    The status is ``matched`` for a match of more than two rows and ``paired`` for a one-to-one match, which prevents
    adding an unrelated entry to a loan that already reconciles. Otherwise it is ``unmatched`` or ``ambiguous``.

    Every row is checked for a two-part split. If several distinct pairs of amounts fit, one is chosen, unless the
    row's booking window has more than ``max_in_reach`` rows on the opposite side. Only then is it ``ambiguous``.
    """
    orphans = stage(find_orphans(origination, ledger))
    passes = (
        partial(
            _propose_bundle_matches,
            max_gap=tolerance_to_cents(tolerance),
            booking_days=booking_days,
            with_runs=False,
        ),
        partial(
            _propose_bundle_matches,
            max_gap=0,
            booking_days=booking_days,
            with_runs=True,
        ),
    )
    matched = []
    items = _filter_two_sided_customers(orphans)
    for propose in passes:
        matched.append(_resolve_matches(items, propose))
        items = _filter_two_sided_customers(
            items.join(matched[-1], _ORPHAN_KEY, "anti")
        )
    items = stage(_flag_dense_rows(items, booking_days, max_in_reach))
    matched.append(
        _resolve_matches(
            items, partial(_propose_two_part_matches, booking_days=booking_days)
        )
    )
    dense_matches, ambiguous = _resolve_dense_matches(
        items.join(matched[-1], _ORPHAN_KEY, "anti"), booking_days
    )
    matched += dense_matches
    return _format_match_report(
        orphans.join(union_by_name(*matched), _ORPHAN_KEY, "left").join(
            ambiguous, _ORPHAN_KEY, "left"
        )
    )


def split_booking_match(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
    max_in_reach: int = MAX_CANDIDATE_ROWS,
) -> DataFrame:
    """Match groups of unmatched approvals to groups of unmatched ledger entries by total amount."""
    return match_groups(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER),
        tolerance,
        booking_days,
        max_in_reach,
    )


def _filter_two_sided_customers(items: DataFrame) -> DataFrame:
    customers = items.groupBy(*CUSTOMER_KEY).agg(
        (F.min("is_left") != F.max("is_left")).alias("two_sided")
    )
    return stage(lookup(items, customers.filter("two_sided"), CUSTOMER_KEY, "semi"))


def _resolve_matches(
    items: DataFrame, propose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one pass's matched orphans. ``propose`` returns a row per ``match`` and orphan, with the copies ``used``.

    When proposals conflict on a row, the one that sorts first wins. For customers with a rejected proposal,
    the remaining rows are retried.
    """
    resolved, pending = [], items
    while True:
        proposals = stage_result(
            items.sparkSession, lambda: _mark_winning_proposals(propose(pending))
        )
        resolved.append(proposals.filter("won"))
        rejected = proposals.filter("not won")
        if rejected.isEmpty():
            return union_by_name(*resolved)
        pending, previous = (
            stage(
                filter_by_keys(pending, rejected, CUSTOMER_KEY).join(
                    resolved[-1], _ORPHAN_KEY, "anti"
                )
            ),
            pending,
        )
        if previous is not items:
            delete_staged(previous)


def _resolve_dense_matches(
    items: DataFrame, booking_days: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the matches for dense rows, and the rows that remain ``ambiguous``.

    A match consumes parts that other rows could have used, which may leave those rows with one candidate pair or
    none. A customer's rows that had any candidate pair are therefore retried until no new matches are found.
    """
    spark, pending = items.sparkSession, items
    resolved = []
    ambiguous = [items.select(*_ORPHAN_KEY, F.lit(True).alias("ambiguous")).limit(0)]
    while not pending.filter("crowded").isEmpty():
        candidates = stage_result(
            spark, lambda: _find_dense_pair_sums(pending, booking_days)
        )
        unambiguous = candidates.filter("not ambiguous")
        if unambiguous.isEmpty():
            ambiguous.append(candidates)
            break
        accepted = stage_result(
            spark,
            lambda: _mark_winning_proposals(
                _propose_matches_by_rank(unambiguous, pending, booking_days)
            ).filter("won"),
        )
        resolved.append(accepted)
        ambiguous.append(
            stage(
                lookup(
                    candidates,
                    accepted.select(*CUSTOMER_KEY).distinct(),
                    CUSTOMER_KEY,
                    "anti",
                )
            )
        )
        remaining = (
            filter_by_keys(pending, accepted, CUSTOMER_KEY)
            .join(accepted, _ORPHAN_KEY, "anti")
            .drop("crowded")
        )
        pending, previous = (
            stage(
                remaining.join(
                    candidates.select(*_ORPHAN_KEY, "crowded"), _ORPHAN_KEY, "left"
                )
            ),
            pending,
        )
        delete_staged(candidates)
        if previous is not items:
            delete_staged(previous)
    return resolved, union_by_name(*ambiguous).select(*_ORPHAN_KEY, "ambiguous")


def _mark_winning_proposals(proposals: DataFrame) -> DataFrame:
    """Add each match's totals and a ``won`` flag, true if it is the best proposal for all of its rows."""
    # The booking window bounds the number of proposals per orphan, and therefore the window partition size.
    is_best = F.col("match") == F.min("match").over(Window.partitionBy(*_ORPHAN_KEY))
    flagged = stage(
        proposals.select(*_ORPHAN_KEY, "match", "used", is_best.alias("is_best"))
    )
    is_left = F.col("is_left")
    cents = F.col("cents") * F.col("used")
    matches = flagged.groupBy(*CUSTOMER_KEY, "match").agg(
        F.bool_and("is_best").alias("won"),
        F.sum(F.when(is_left, F.col("used"))).alias("num_approvals"),
        F.sum(F.when(~is_left, F.col("used"))).alias("num_entries"),
        F.sum(F.when(is_left, cents)).alias("approved_cents"),
        F.sum(F.when(~is_left, cents)).alias("booked_cents"),
        F.min(F.when(is_left, F.struct(*ITEM_COLUMNS))).alias("first_approval"),
    )
    return lookup(flagged, matches, [*CUSTOMER_KEY, "match"], "inner")


def _propose_bundle_matches(
    items: DataFrame, max_gap: int, booking_days: int, with_runs: bool
) -> DataFrame:
    """Propose bundle pairs, ranked by smallest difference in totals, then by strongest relation."""
    part_ids = (
        F.concat_ws(":", F.lit(prefix), *columns)
        for prefix, columns in _RELATION_KEYS.items()
    )
    members = items.withColumn("part", F.explode(F.array(*part_ids)))
    bundles = stage(_build_bundles(members, booking_days, with_runs))

    match = F.struct(
        F.abs(F.col("left_cents") - F.col("right_cents")).alias("gap"),
        "left_id",
        "right_id",
    )
    proposals = (
        explode_pairs(pair_closest(bundles, CUSTOMER_KEY, max_gap, booking_days))
        .join(bundles, _ORPHAN_KEY)
        .select(
            *_SIDE_KEY,
            F.explode("parts").alias("part"),
            match.alias("match"),
            F.col("id").alias("bundle"),
        )
    )
    copies_used = F.when(
        F.col("bundle").startswith(_ALL_COPIES_RELATION), F.col("copies")
    ).otherwise(1)
    return lookup(members, proposals, [*_SIDE_KEY, "part"], "inner").withColumn(
        "used", copies_used
    )


def _build_bundles(members: DataFrame, booking_days: int, with_runs: bool) -> DataFrame:
    """Return the bundles that fit in a booking window as items, each listing its groups of rows in ``parts``."""
    parts = (
        members.groupBy(*_SIDE_KEY, "part")
        .agg(
            F.min("day").alias("day"),
            F.max("day").alias("last_day"),
            F.try_sum("cents").alias("cents"),
            F.try_sum(F.try_multiply("cents", "copies")).alias("copied_cents"),
            F.bit_xor(F.xxhash64(*ITEM_COLUMNS)).alias("fingerprint"),
        )
        .filter(F.col("last_day") - F.col("day") <= booking_days)
    )
    # Several relations may group the same rows; deduplicate them, keeping the strongest.
    bundles = (
        parts.groupBy(*_SIDE_KEY, "day", "cents", "copied_cents", "fingerprint")
        .agg(F.min("part").alias("id"))
        .withColumn("parts", F.array("id"))
    )
    if with_runs:
        bundles = union_by_name(
            bundles,
            _build_day_ranges(
                parts.filter(F.col("part").startswith(_SAME_DAY)), booking_days
            ),
        )
    with_duplicates = F.struct(
        F.concat(F.lit(_ALL_COPIES_RELATION), "id").alias("id"),
        F.col("copied_cents").alias("cents"),
    )
    variants = F.array(
        F.struct("id", "cents"),
        F.when(F.col("copied_cents") != F.col("cents"), with_duplicates),
    )
    return bundles.select(*_SIDE_KEY, "day", "parts", F.inline(variants)).filter(
        F.isnotnull("cents")
    )


def _build_day_ranges(daily_totals: DataFrame, booking_days: int) -> DataFrame:
    """Build every range of two or more successive days with orphans. Daily totals keep the cost per day constant."""
    forward_window = (
        Window.partitionBy(*_SIDE_KEY).orderBy("day").rangeBetween(0, booking_days)
    )
    day_range = F.slice("ahead", 1, "length")
    total_columns = ("cents", "copied_cents")
    return (
        daily_totals.withColumn(
            "ahead",
            F.collect_list(F.struct("part", *total_columns)).over(forward_window),
        )
        .filter(F.size("ahead") > 1)
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("ahead"))))
        .select(
            *_SIDE_KEY,
            F.concat_ws(":", F.lit(_RUN_OF_DAYS), "day", "length").alias("id"),
            "day",
            *(
                F.aggregate(day_range[name], F.lit(0).cast("bigint"), F.try_add).alias(
                    name
                )
                for name in total_columns
            ),
            day_range["part"].alias("parts"),
        )
    )


def _period_index(day: Column, booking_days: int) -> Column:
    return integer_divide(day, booking_days + 1)


def _window_start_day(booking_days: int) -> Column:
    """Return the earliest day on which a row's parts could be dated."""
    return F.col("day") - F.when(F.col("is_left"), 0).otherwise(booking_days)


def _key_by_opposite_side(targets: DataFrame, booking_days: int) -> DataFrame:
    """Pack each row into a ``whole`` struct, keyed by the opposite side and each ``period`` its parts could fall in."""
    first_day = _window_start_day(booking_days)
    periods = F.sequence(
        _period_index(first_day, booking_days),
        _period_index(first_day + booking_days, booking_days),
    )
    target = F.struct(*targets.drop(*CUSTOMER_KEY).columns).alias("whole")
    opposite_side = (~F.col("is_left")).alias("is_left")
    keyed = targets.select(
        *CUSTOMER_KEY,
        target,
        opposite_side,
        first_day.alias("first_day"),
        periods.alias("periods"),
    )
    return keyed.withColumn("period", F.explode("periods"))


def _in_booking_window(day: Column, booking_days: int) -> Column:
    return (day - F.col("first_day")).between(0, booking_days)


def _flag_dense_rows(
    items: DataFrame, booking_days: int, max_in_reach: int
) -> DataFrame:
    """Flag rows with over ``max_in_reach`` opposite-side candidates as ``crowded``, using only daily counts."""
    daily_counts = items.groupBy(*_SIDE_KEY, "day").count()
    density_flags = (
        _key_by_opposite_side(daily_counts.drop("count"), booking_days)
        .join(
            daily_counts.withColumn(
                "period", _period_index(F.col("day"), booking_days)
            ),
            [*_SIDE_KEY, "period"],
        )
        .filter(_in_booking_window(F.col("day"), booking_days))
        .groupBy(*CUSTOMER_KEY, "whole")
        .agg((F.sum("count") > max_in_reach).alias("crowded"))
    )
    return lookup(
        items,
        density_flags.select(*CUSTOMER_KEY, "whole.*", "crowded"),
        [*_SIDE_KEY, "day"],
        "inner",
    )


def _propose_two_part_matches(items: DataFrame, booking_days: int) -> DataFrame:
    """For each non-dense row, propose two opposite-side rows that sum to it.

    Ties between pairs are broken by hash, so that loans of equal amount do not all compete for the same parts.
    """

    def select_parts(alias: str) -> DataFrame:
        period = _period_index(F.col("day"), booking_days).alias("period")
        return items.select(
            *_SIDE_KEY,
            period,
            F.struct("is_left", *ITEM_COLUMNS, "copies").alias(alias),
        )

    target, smaller, larger = map(F.col, ("whole", "smaller", "larger"))
    targets = _key_by_opposite_side(
        items.filter("not crowded").select(*_ORPHAN_KEY, "copies"), booking_days
    )
    candidates = (
        targets.join(select_parts("smaller"), [*_SIDE_KEY, "period"])
        .filter(
            _in_booking_window(smaller.day, booking_days)
            & (smaller.cents > 0)
            & (2 * smaller.cents <= target.cents)
        )
        .withColumn("period", F.explode("periods"))
        .withColumn("missing", target.cents - smaller.cents)
        .join(
            select_parts("larger").withColumn("missing", larger.cents),
            [*_SIDE_KEY, "period", "missing"],
        )
        .filter(
            _in_booking_window(larger.day, booking_days)
            & ((smaller != larger) | (smaller.copies > 1))
        )
    )
    best_pair = F.min(
        F.struct(F.xxhash64(target, smaller, larger).alias("draw"), smaller, larger)
    )
    splits = (
        candidates.groupBy(*CUSTOMER_KEY, target)
        .agg(best_pair.alias("choice"))
        .select(*CUSTOMER_KEY, target, "choice.*")
    )
    return _explode_split_proposals(splits)


def _find_dense_pair_sums(items: DataFrame, booking_days: int) -> DataFrame:
    """Return the dense rows that equal a sum of two parts, with the ``smaller`` amount and an ``ambiguous`` flag."""
    dense_rows = items.filter("crowded").withColumn(
        "first_day", _window_start_day(booking_days)
    )
    parts = filter_by_keys(items, dense_rows, CUSTOMER_KEY).withColumn(
        "is_left", ~F.col("is_left")
    )
    pair_sums = find_pair_sums(
        dense_rows.withColumn("day", F.col("first_day")), parts, _SIDE_KEY, booking_days
    )
    pair_sums = stage(
        pair_sums.withColumnsRenamed({"day": "first_day", "several": "ambiguous"})
    )
    return lookup(dense_rows, pair_sums, [*_SIDE_KEY, "first_day", "cents"], "inner")


def _propose_matches_by_rank(
    targets: DataFrame, items: DataFrame, booking_days: int
) -> DataFrame:
    """For each target whose ``smaller`` amount is known, propose two opposite-side rows that sum to it.

    Parts are assigned round-robin: the n-th target needing an amount gets the n-th part with that amount, wrapping
    around within its booking window. This distributes equal parts among equal loans without a many-to-many join.
    """
    target, first_rank, last_rank = map(F.col, ("whole", "first", "last"))
    amount_key = [*_SIDE_KEY, "cents"]
    amount_window = Window.partitionBy(*amount_key)
    part_rank = F.row_number().over(amount_window.orderBy("day", "id"))
    parts = stage(
        filter_by_keys(items, targets, CUSTOMER_KEY).select(
            *_ORPHAN_KEY, part_rank.alias("place")
        )
    )
    daily_ranks = parts.groupBy(*amount_key, "day").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    target_rank = F.row_number().over(amount_window.orderBy(target.day, target, "part"))
    part_struct = F.struct("is_left", *ITEM_COLUMNS)
    splits = (
        _key_by_opposite_side(targets.select(*_ORPHAN_KEY, "smaller"), booking_days)
        .select(
            "*",
            F.posexplode(F.array(target.smaller, target.cents - target.smaller)).alias(
                "part", "cents"
            ),
        )
        .join(
            daily_ranks.withColumn("period", _period_index(F.col("day"), booking_days)),
            [*amount_key, "period"],
        )
        .filter(_in_booking_window(F.col("day"), booking_days))
        .groupBy(*amount_key, "whole", "part")
        .agg(F.min(first_rank).alias("first"), F.max(last_rank).alias("last"))
        .withColumn(
            "place",
            first_rank + F.pmod(target_rank - first_rank, last_rank - first_rank + 1),
        )
        .join(parts, [*amount_key, "place"])
        .groupBy(*CUSTOMER_KEY, "whole")
        .agg(
            F.min_by(part_struct, "part").alias("smaller"),
            F.max_by(part_struct, "part").alias("larger"),
        )
    )
    return _explode_split_proposals(
        splits.withColumns(
            {"draw": F.xxhash64(target), "whole": target.dropFields("smaller")}
        )
    )


def _explode_split_proposals(splits: DataFrame) -> DataFrame:
    """Explode each split into proposal rows for its ``whole``, ``smaller`` and ``larger`` items, ranked by ``draw``."""
    target, smaller, larger = map(F.col, ("whole", "smaller", "larger"))
    match = F.struct(
        F.lit(0).cast("bigint").alias("gap"),
        F.concat(F.lit(_ANY_TWO), "draw").alias("left_id"),
        F.to_json(target).alias("right_id"),
    )
    exploded = splits.select(
        *CUSTOMER_KEY, match.alias("match"), F.inline(F.array(target, smaller, larger))
    )
    return exploded.groupBy(*_ORPHAN_KEY, "match").agg(F.count("*").alias("used"))


def _format_match_report(items: DataFrame) -> DataFrame:
    match_size = F.col("num_approvals") + F.col("num_entries")
    status = (
        F.when(match_size > 2, "matched")
        .when(match_size == 2, "paired")
        .when(F.col("ambiguous"), "ambiguous")
    )
    match_kind = (
        F.when(F.col("num_approvals") == 1, "split")
        .when(F.col("num_entries") == 1, "merged")
        .otherwise("regrouped")
    )
    approved, booked = (
        from_cents(F.col(name)).cast(TOTAL_TYPE)
        for name in ("approved_cents", "booked_cents")
    )
    match_id = F.concat_ws(
        "/", "clienteid", *item_columns("first_approval.", "loanid", "date", "amount")
    )
    return items.select(
        "clienteid",
        F.when(F.col("is_left"), ORIGINATION).otherwise(LEDGER).alias("source"),
        *item_columns("", "loanid", "entry_date", "amount"),
        "copies",
        status.otherwise("unmatched").alias("status"),
        or_zero("used").alias("copies_matched"),
        F.when(match_size.isNotNull(), match_id).alias("match_id"),
        F.when(match_size > 2, match_kind).alias("match_kind"),
        "num_approvals",
        "num_entries",
        approved.alias("total_approved"),
        booked.alias("total_ledger"),
        (approved - booked).alias("difference"),
    )
