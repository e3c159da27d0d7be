"""Process a raw corpus into balanced shards of training text.

Five stages run in order, each on the full output of the previous stage. Every result is written as Parquet to shared
storage and read back, so that a lost executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.decontamination import drop_contaminated
from tieout.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tieout.llm.mixing import apply_mix, plan_mix
from tieout.llm.quality_model import drop_low_quality, fit_on_labels
from tieout.llm.sharding import assign_shards
from tieout.llm.tables import read_corpus
from tieout.workspace import delete_staged, stage_result

# Config key for the directory that persists the slot-to-shard map across runs. If unset, each run builds a new map.
SLOT_MAP_SETTING = "spark.tieout.llm.slotMapDir"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, which scores only the text. Without labels, keep all rows."""
    return drop_low_quality(
        docs, fit_on_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Rows with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 1, 2 and 3, null source last. Upsampled rows keep their id."""
    return apply_mix(docs, plan_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of 16 shards of roughly equal byte size."""
    return assign_shards(docs, map_dir=spark.conf.get(SLOT_MAP_SETTING, None))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    docs = raw_docs = read_corpus(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs, previous_docs = (
            stage_result(spark, partial(apply_stage, spark, docs, sf_dir)),
            docs,
        )
        if previous_docs is not raw_docs:
            delete_staged(previous_docs)
    return docs
