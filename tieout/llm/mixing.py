"""Mix sources to target weights by upsampling or downsampling their documents.

``plan_mix`` counts the words in each source and derives its sampling rate. ``apply_mix`` then emits each document
floor(rate) times, plus once more if a hash-based uniform draw falls below the fractional part of the rate. The
document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.columns import text_or_empty, word_count
from tieout.llm.tables import lookup_join, read_corpus
from tieout.operators.frames import create_literal_df
from tieout.operators.running_totals import running_totals
from tieout.workspace import stage, stage_result

Weights = Mapping[str | None, float] | Sequence[float]

ROTATING_WEIGHTS = (1.0, 2.0, 3.0)

_DRAW_BITS = 53


def plan_mix(
    docs: DataFrame,
    weights: Weights = ROTATING_WEIGHTS,
    budget: float = 1.0,
    max_rate: int = 3,
    seeds: Sequence[int] = range(16),
    tolerance: float = 0.02,
) -> DataFrame:
    """Build a sampling plan with each ``source``'s ``source_size`` in words, ``target``, ``rate`` and ``seed``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed to the other sources by weight.
    ``weights`` is either a mapping by source name, where missing sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last.

    In a small source, a few long documents can push the sampled size far from the target. Each source therefore
    uses the first of ``seeds`` that comes within ``tolerance`` of its target, or the closest if none does. Pass a
    single seed for strictly independent draws.

    A null source is treated as its own group. A null text has no words, and a source with no words has rate 0.
    """
    if (
        budget < 0
        or max_rate < 1
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError(
            "The budget and the weights cannot be negative, and max_rate must be at least 1."
        )

    def build_plan() -> DataFrame:
        doc_sizes = stage(
            docs.select(
                "source",
                word_count(text_or_empty()).alias("size"),
                _row_hash().alias("identity"),
            )
        )
        sources = stage(
            _assign_weights(
                stage(
                    doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                ),
                weights,
            )
        )
        cap = F.col("source_size") * float(max_rate)
        target = F.least(
            F.col("weight") * _solve_words_per_weight(sources, cap, budget), cap
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        rates = sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
        return _choose_seeds(doc_sizes, rates, seeds, tolerance)

    return stage_result(docs.sparkSession, build_plan)


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan on ``source`` and add each row's number of ``copies``, overwriting columns of the same name.

    Sampling depends only on the seed, id and text, so it is deterministic and duplicate rows get the same count.
    Rows whose source is missing from the plan get 0 copies.
    """
    copies = _sample_copy_count(F.col("rate"), _row_hash(), F.col("seed"))
    return lookup_join(docs, F.col("source"), plan).withColumn(
        "copies", F.coalesce(copies, F.lit(0))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated unchanged by its count from ``with_copies``."""
    counted = with_copies(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), plan
    )
    return counted.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights 1, 2 and 3."""
    docs = read_corpus(spark, data_dir)
    counted = with_copies(docs, plan_mix(docs)).withColumn(
        "size", word_count(text_or_empty())
    )
    n_sampled = F.col("size") * F.col("copies")
    return counted.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_copy_count(rate: Column, row_hash: Column, seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(seed, row_hash), 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources, F.col("source"), weights_df).fillna({"weight": 0.0})
    ranked = running_totals(
        sources.withColumn("one", F.lit(1)),
        [F.col("source").asc_nulls_last()],
        {"rank": "one"},
    )
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        "source_size",
        F.lit([float(weight) for weight in weights])[index].alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit weight by water-filling: increase it until uncapped sources use the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        candidate = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if candidate is None or candidate <= words_per_weight:
            return words_per_weight
        words_per_weight = candidate


def _choose_seeds(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int], tolerance: float
) -> DataFrame:
    trials = lookup_join(doc_sizes, F.col("source"), rates).select(
        "*",
        F.posexplode(F.lit(list(seeds)).cast("array<bigint>")).alias("trial", "seed"),
    )
    n_sampled = F.sum(
        F.col("size")
        * _sample_copy_count(F.col("rate"), F.col("identity"), F.col("seed"))
    )
    error = F.greatest(F.abs(n_sampled - F.col("target")), F.col("target") * tolerance)
    trial_errors = trials.groupBy(*rates.columns, "trial", "seed").agg(
        error.alias("miss")
    )
    return trial_errors.groupBy(*rates.columns).agg(
        F.min_by("seed", F.struct("miss", "trial")).alias("seed")
    )
