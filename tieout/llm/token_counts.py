"""Count tokens using a cache keyed by text digest, so that a tokenizer never re-encodes the same text.

The cache is an append-only Parquet table of (``digest``, ``n_tokens``), partitioned by tokenizer version. Runs that
append the same digest write the same count, so concurrent runs and retries are safe.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator, Sized
from importlib import metadata
from pathlib import Path
from typing import Any

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import chunk_texts
from tieout.llm.byte_bpe import build_tiktoken_arguments
from tieout.llm.columns import digest, text_or_empty
from tieout.llm.tables import lookup_join, read_corpus, split_by_bloom_filter
from tieout.operators.frames import create_literal_df
from tieout.workspace import list_paths, resolve_output_folder, stage, stage_result

TOKEN_LIMIT = 512

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Bound memory use: an encoding takes about 100 bytes per token.
_ENCODE_CHUNK_BYTES = 256 << 10


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full text, replacing existing columns with those names.

    ``tokenizer`` is the path to a Hugging Face tokenizers ``.json`` or SentencePiece ``.model`` file, which is only
    needed on the driver. No BOS or EOS tokens are added, and truncation and padding are disabled. Without
    ``cache_dir`` the cache lasts only for this run.

    Text is normalised before hashing and encoding: null becomes an empty string, then ``normalise`` is applied if
    given. Texts that are identical after normalisation, including duplicate rows, are encoded once. Empty input
    leaves the cache unchanged.
    """
    spark = docs.sparkSession
    suffix = Path(tokenizer).suffix
    definition = Path(tokenizer).read_bytes()
    if suffix not in _LIBRARIES:
        raise ValueError(f"{tokenizer} is neither a .json nor a .model file.")
    version = hashlib.sha256(
        metadata.version(_LIBRARIES[suffix]).encode() + b"\0" + definition
    ).hexdigest()[:32]
    cache_path = f"{resolve_output_folder(spark, cache_dir)}/tokenizer={version}"
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    texts = docs.select(content.alias("content")).withColumn(
        "digest", digest(F.col("content"))
    )

    def get_or_compute_counts() -> DataFrame:
        digests = stage(texts.select("digest").distinct())
        cache_misses = stage(
            digests.join(_read_cache(spark, cache_path), "digest", "anti")
        )
        if n_misses := cache_misses.count():
            # Duplicates are dropped map-side. With a warm cache, the Bloom filter removes most texts before the shuffle.
            candidates = (
                split_by_bloom_filter(texts, cache_misses, "digest")[0]
                if 2 * n_misses < digests.count()
                else texts
            )
            uncached_texts = candidates.dropDuplicates(["digest"]).join(
                cache_misses, "digest", "semi"
            )
            _encode(uncached_texts, suffix, definition).write.mode("append").parquet(
                cache_path
            )
        return _read_cache(spark, cache_path).join(digests, "digest", "semi").distinct()

    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return lookup_join(
        docs_with_size, digest(content), stage_result(spark, get_or_compute_counts)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and byte-level BPE tokens in each document and flag those over the token limit."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        cache_dir,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not list_paths(spark, cache_path):
        return create_literal_df(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


def _encode(texts: DataFrame, suffix: str, definition: bytes) -> DataFrame:
    tiktoken_kwargs = (
        build_tiktoken_arguments(definition) if suffix == ".json" else None
    )
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        (definition, tiktoken_kwargs)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(suffix, *tokenizer_broadcast.value)
        for batch in batches:
            contents, lengths = batch["content"], []
            for chunk in chunk_texts(contents, _ENCODE_CHUNK_BYTES):
                lengths.extend(map(len, encoder(contents[chunk].to_pylist())))
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": pa.array(lengths, pa.int64())}
            )

    return texts.mapInArrow(encode_batches, _CACHE_SCHEMA)


def _load_encoder(
    suffix: str, definition: bytes, tiktoken_kwargs: dict[str, Any] | None
) -> Callable[[list[str]], list]:
    """Load a single-threaded encoder, since Spark already runs one task per core."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: processor.encode(texts, num_threads=1)
    return (
        _build_byte_bpe_encoder(definition, tiktoken_kwargs)
        if tiktoken_kwargs
        else _build_huggingface_encoder(definition)
    )


def _build_byte_bpe_encoder(
    definition: bytes, tiktoken_kwargs: dict[str, Any]
) -> Callable[[list[str]], list]:
    encoding = tiktoken.Encoding(**tiktoken_kwargs)
    get_fallback_encoder = functools.cache(_build_huggingface_encoder)

    def encode(text: str) -> Sized:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken fails on runs of about a million whitespace characters, so fall back to Hugging Face.
            return get_fallback_encoder(definition)([text])[0]

    return lambda texts: [encode(text) for text in texts]


def _build_huggingface_encoder(definition: bytes) -> Callable[[list[str]], list]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
