"""Helpers for reading corpus tables, skew-aware joins and bounded sampling."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.columns import in_fold
from tieout.operators.joins import equi_join, lookup
from tieout.operators.sizing import estimate_size_bytes
from tieout.workspace import scratch_scope, stage

BROADCAST_BYTES_SETTING = "spark.tieout.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20

_HASH_ENTRY_BYTES = 32
_MAX_KEYS_PER_WORD = 32


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a staged lookup table that has no null keys.

    Supports inner, left, semi and anti joins. The lookup table is broadcast if its measured size is within
    ``broadcast_bytes``. Otherwise the keys of ``df`` are counted first and hot keys are salted for a shuffle join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        df.join(F.broadcast(lookup_df), keys, how)
        if _is_broadcastable(lookup_df)
        else lookup(df, lookup_df, keys, how)
    )


def sparse_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a wide DataFrame to a staged lookup table that contains only a small fraction of its keys.

    Supports inner, semi and anti joins. If the lookup table is too large to broadcast, only the rows that pass
    ``split_by_bloom_filter`` are shuffled, with hot keys salted.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    joined_df = lookup(candidates_df, lookup_df, [key], how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the staged ``lookup_df`` and rows whose key definitely is not.

    The Bloom filter sets three bits in one 64-bit word per key and is capped at ``broadcast_bytes``. If the keys
    would saturate it, all rows are returned as possible matches.
    """
    n_keys = lookup_df.count()
    n_words = min(n_keys // 4 + 1, broadcast_bytes(lookup_df.sparkSession) // 8)
    if n_keys > n_words * _MAX_KEYS_PER_WORD or not n_words:
        return df, df.limit(0)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(F.lit(seed), key))
        for seed in range(3)
    )
    mask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = mask.eqNullSafe(F.col("_bits").bitwiseAND(mask))
    return probed_df.filter(might_contain).drop("_word", "_bits"), probed_df.filter(
        ~might_contain
    ).drop("_word", "_bits")


def lookup_join(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``key`` to the unique first column of the staged ``lookup_df`` and add its remaining columns.

    The join is null-safe. Added columns are null for unmatched rows and replace existing columns of the same name.
    As in ``skew_join``, a small lookup table is broadcast; otherwise hot keys are salted.
    """
    lookup_key, *value_columns = lookup_df.columns
    join_key = f"key_{uuid.uuid4().hex}"
    keyed_df = df.withColumn(join_key, key).drop(*value_columns)
    lookup_df = lookup_df.withColumnRenamed(lookup_key, join_key)
    # Temporarily rename the caller's columns to avoid collisions with the columns added by salting.
    passthrough_columns = keyed_df.columns[:-1]
    keyed_df = keyed_df.toDF(
        *(f"{join_key}_{i}" for i in range(len(passthrough_columns))), join_key
    )
    if _is_broadcastable(lookup_df):
        joined_df = equi_join(keyed_df, F.broadcast(lookup_df), [join_key], "left")
    else:
        joined_df = lookup(keyed_df, lookup_df, [join_key])
    return joined_df.drop(join_key).toDF(*passthrough_columns, *value_columns)


def sample_by_key(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the rows for at most ``limit`` distinct values of ``column``, sampled deterministically by hash."""
    key_hash = F.xxhash64(column)
    with scratch_scope(df.sparkSession):
        hashes_df = stage(df.select(key_hash.alias("rank")).distinct())
        # Hashes are uniform, so the smallest fall within this fraction of the range. Prefiltering limits task output.
        fraction = min(1.0, (2 * limit + 100) / max(hashes_df.count(), 1))
        lowest_hashes_df = (
            hashes_df.filter(F.col("rank") <= (fraction - 0.5) * 2.0**64)
            .orderBy("rank")
            .limit(limit)
        )
        max_hash = lowest_hashes_df.select(F.max("rank")).first()[0]
    return df.filter(key_hash <= F.lit(max_hash).cast("long"))


def select_most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts from a staged table.

    The cutoff comes from a histogram of at most 256 logarithmic buckets, which avoids sorting the table.
    """
    bucket = F.floor(F.log2(F.col(column) + 1) * 4)
    cumulative_rows = 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts


def is_label_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from classifier training."""
    return in_fold(5, 0)


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label``, excluding held-out rows and rows where either is null."""
    return (
        labels.filter(~is_label_held_out())
        .select("doc_id", F.col(column).alias("label"))
        .dropna()
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``text`` and mean ``label`` for at most ``limit`` labelled ids, without shuffling the texts."""
    sampled_labels = (
        sample_by_key(labels, "doc_id", limit)
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` fits within the broadcast limit.

    Compressed file size can only rule a table out, so row sizes are also measured if that check passes.
    """
    max_bytes = broadcast_bytes(df.sparkSession)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _HASH_ENTRY_BYTES
    return (
        estimate_size_bytes(df) <= max_bytes
        and (df.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
    )
