"""Exact Jaccard self-join of word shingles, as a blocked product of the document-by-shingle matrix with itself.

1. Documents with identical shingle sets are deduplicated into one *node*, a row of the matrix.
2. Two nodes can only reach the threshold if they are similar in size and share several shingles in their *prefixes*,
   the rarest shingles of each (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD 2012). Nodes are
   assigned to candidate *groups* so that every such pair shares one. All other pairs are below the threshold.
3. Each group is split into *blocks* of bounded size. A task multiplies one pair of blocks, a *tile*, and discards
   the pairs whose overlap is below the minimum required for their sizes.

Candidate pairs are never materialized, and no group, shingle or document is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import integer_divide
from tieout.llm.arrays import map_texts, chunk_texts
from tieout.llm.columns import row_key, text_or_empty
from tieout.llm.shingles import count_shared_shingles, compute_shingle_sets
from tieout.llm.tables import select_most_frequent, read_corpus, skew_join, sparse_join
from tieout.operators.components import connected_components
from tieout.operators.frames import union_by_name
from tieout.workspace import stage, stage_result

_MAX_COMMON_SHINGLES = 1_000_000
# Prefix length is slack + 1 + slack // this value, where slack is the number of shingles a matching set may lack.
_SLACK_PER_EXTRA_SHINGLE = 4
_ROWS_PER_BLOCK = 1024
# Groups with more blocks than this are treated as hot and skip the full all-pairs comparison.
_HOT_GROUP_BLOCKS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard index of their sets of ``width``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``width`` words is one
    shingle. Null text and text without words have an empty set and never match. ``block_bytes`` is the target
    amount of text per block.
    """

    width: int = 5
    threshold: float = 0.8
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


class JaccardJoinResult(NamedTuple):
    """``members`` has each row's ``doc_id``, ``n_shingles`` and ``node``; a node's rows have identical shingle sets.

    ``links`` has one row per matching pair: ``node``, ``other`` (the larger id) and their ``jaccard`` index.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct shingle sets. Unlike components, pairs are quadratic in cluster size."""
    matrix = _ShingleMatrix(docs, similarity)
    links = stage(
        matrix.multiply(matrix.by_size(matrix.members), spanning=False).distinct()
    )
    return JaccardJoinResult(
        matrix.rows_with_nodes().select("doc_id", "n_shingles", "node"), links
    )


def find_near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each input row produces one output row and is matched on its own text, regardless of its id. Null ids are ignored
    in the minimum, so a component with only null ids has a null ``component_id``. Other columns are ignored.
    """

    def label_components() -> DataFrame:
        rows = stage(_ShingleMatrix(docs, similarity).rows_with_components())
        component_stats = rows.groupBy("component").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
        min_ids = stage(component_stats.where(F.col("rows") > 1).drop("rows"))
        component_id = F.coalesce("first_id", "doc_id").alias("component_id")
        return skew_join(rows, min_ids, "component", "left").select(
            "doc_id", "n_shingles", component_id
        )

    return stage_result(docs.sparkSession, label_components)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per component, choosing the smallest id (nulls last). Keep all rows without words."""

    def find_duplicate_keys() -> DataFrame:
        """Return the keys that have rows to drop, with a flag for whether to retain one of their rows."""
        rows = (
            _ShingleMatrix(docs, similarity)
            .rows_with_components()
            .where(F.col("n_shingles") > 0)
        )
        key_counts = stage(rows.groupBy("component", "key", "doc_id").count())
        canonical_keys = key_counts.groupBy("component").agg(
            F.min_by("key", F.struct(F.isnull("doc_id"), "doc_id", "key")).alias(
                "first"
            ),
            F.sum("count").alias("rows"),
        )
        duplicates = skew_join(
            key_counts, stage(canonical_keys.where(F.col("rows") > 1)), "component"
        )
        is_canonical = F.col("key") == F.col("first")
        return duplicates.where(~is_canonical | (F.col("count") > 1)).select(
            "key", is_canonical.alias("one_stays")
        )

    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    duplicate_keys = stage_result(docs.sparkSession, find_duplicate_keys)
    deduplicated = sparse_join(keyed_docs, duplicate_keys, "key", "anti")
    if not (tied_keys := duplicate_keys.where("one_stays")).isEmpty():
        tied_rows = sparse_join(keyed_docs, tied_keys, "key", "semi")
        deduplicated = union_by_name(
            deduplicated,
            tied_rows.groupBy("key").agg(
                F.min_by("row", F.col("row").cast("string")).alias("row")
            ),
        )
    return deduplicated.select("row.*")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate components using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_components(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    )


class _ShingleMatrix:
    """The document-by-shingle matrix. ``members`` assigns nodes to the candidate groups that may contain matches.

    Rows are shuffled as text, which is half the size of their hashed shingles.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.rows = stage(_compute_signatures(docs, similarity))
        canonical_row = F.min_by(
            F.struct(F.col("row").alias("node"), "n_shingles", "prefix"), "row"
        )
        distinct_sets = (
            self.rows.where(F.col("n_shingles") > 0)
            .groupBy("set_digest")
            .agg(canonical_row.alias("first"))
        )
        nodes = self.rows.select(
            F.col("row").alias("node"), "key", "n_shingles", "n_bytes"
        )
        weight = F.greatest(
            F.col("n_bytes") / similarity.block_bytes, F.lit(1 / _ROWS_PER_BLOCK)
        )
        groups = _build_candidate_groups(
            distinct_sets.select("first.*"), similarity.ratio
        ).join(nodes, "node")
        self.members = stage(groups.withColumn("weight", F.least(weight, F.lit(1.0))))

        candidate_keys = stage(self.members.select("key", "node").distinct())
        texts = sparse_join(
            docs.select(row_key().alias("key"), "text"), candidate_keys, "key", "inner"
        )
        self.texts = stage(texts.select("node", "text").dropDuplicates(["node"]))

    def rows_with_nodes(self) -> DataFrame:
        """Return every input row with its ``node``. Each row without shingles gets its own node."""
        by_digest = self.rows.where(F.col("n_shingles") > 0).groupBy("set_digest")
        duplicate_sets = stage(
            by_digest.agg(F.min("row").alias("node"), F.count("*").alias("rows")).where(
                F.col("rows") > 1
            )
        )
        rows = skew_join(self.rows, duplicate_sets, "set_digest", "left")
        return rows.select(
            "doc_id", "key", "n_shingles", F.coalesce("node", "row").alias("node")
        )

    def rows_with_components(self) -> DataFrame:
        rows = skew_join(
            stage(self.rows_with_nodes()), self._components(), "node", "left"
        )
        return rows.withColumn("component", F.coalesce("component", "node"))

    def by_size(self, members: DataFrame) -> DataFrame:
        """Bucket each group by set size. A node is also added to the bucket of its largest possible match."""
        max_size_ratio = 1 / self.similarity.threshold + 1e-6
        buckets = (
            F.floor(F.log(max(max_size_ratio**3, 1.25), F.col("n_shingles") * factor))
            for factor in (1, max_size_ratio)
        )
        groups = F.array_distinct(
            F.array(*(F.xxhash64("group", bucket) for bucket in buckets))
        )
        return members.withColumn("group", F.explode(groups))

    def multiply(
        self, members: DataFrame, spanning: bool, settled: Column | None = None
    ) -> DataFrame:
        """Return the matching pairs in each group or, with ``spanning``, just enough edges to keep tile connectivity.

        Pairs in which both members satisfy ``settled`` are skipped.
        """
        members = members.withColumn(
            "settled", F.lit(False) if settled is None else settled
        )
        members = stage(members.select("group", "node", "weight", "settled"))

        def count_blocks(condition: Column) -> Column:
            return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0))).cast(
                "int"
            )

        block_counts = members.groupBy("group").agg(
            count_blocks(~F.col("settled")).alias("open_blocks"),
            count_blocks(F.col("settled")).alias("settled_blocks"),
        )
        open_blocks = F.col("open_blocks")
        settled_blocks = F.col("settled_blocks")
        node_hash = F.hash("node")
        block = F.when(
            F.col("settled"), open_blocks + F.pmod(node_hash, settled_blocks)
        )
        n_partner_blocks = open_blocks + F.when(F.col("settled"), 0).otherwise(
            settled_blocks
        )
        tile_rows = (
            skew_join(members, stage(block_counts.where(open_blocks > 0)), "group")
            .join(self.texts, "node")
            .withColumn("block", block.otherwise(F.pmod(node_hash, open_blocks)))
            .select(
                "group",
                "node",
                "text",
                "block",
                F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)).alias("partner"),
            )
            .withColumns(
                {
                    "low": F.least("block", "partner"),
                    "high": F.greatest("block", "partner"),
                }
            )
        )
        match_tile = _make_tile_matcher(
            self.similarity.width, self.similarity.ratio, spanning
        )
        return tile_rows.groupBy("group", "low", "high").applyInArrow(
            match_tile, "node bigint, other bigint, jaccard double"
        )

    def _components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has a match.

        Comparing all pairs in a hot group is quadratic in its size. Instead, the group is first hash-partitioned
        into blocks with two different seeds and each block is compared only with itself, which connects most near
        duplicates. The group's largest component is then marked ``settled``, and only the remaining nodes are
        compared with the whole group.
        """
        group_sizes = self.members.groupBy("group").agg(
            F.ceil(F.sum("weight")).alias("blocks")
        )
        hot_groups = stage(group_sizes.where(F.col("blocks") > _HOT_GROUP_BLOCKS))
        salted_keys = (
            F.xxhash64(
                "group", F.lit(seed), F.pmod(F.xxhash64("node", F.lit(seed)), "blocks")
            )
            for seed in (0, 1)
        )
        group_keys = F.when(F.isnull("blocks"), F.array("group")).otherwise(
            F.array(*salted_keys)
        )
        salted_members = skew_join(
            self.members, hot_groups, "group", "left"
        ).withColumn("group", F.explode(group_keys))
        components = stage(
            connected_components(
                self.multiply(salted_members, spanning=True), "node", "other"
            )
        )
        if hot_groups.isEmpty():
            return components

        hot_members = self.by_size(
            skew_join(self.members, hot_groups, "group", "semi")
        ).join(components, "node", "left")
        hot_members = stage(
            hot_members.withColumn("component", F.coalesce("component", "node"))
        )
        largest = F.max_by("component", F.struct("count", "component")).alias("largest")
        largest_components = stage(
            hot_members.groupBy("group", "component")
            .count()
            .groupBy("group")
            .agg(largest)
        )
        extra_links = self.multiply(
            skew_join(hot_members, largest_components, "group"),
            True,
            settled=F.col("component") == F.col("largest"),
        )
        links = union_by_name(
            extra_links, components.withColumnRenamed("component", "other")
        )
        return stage(connected_components(links, "node", "other"))


def _find_common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Return shingles shared by distinct texts within a chunk, most frequent last. Used only to rank by rarity."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                chunk_shingles = np.concatenate(
                    compute_shingle_sets(batch["text"][chunk].unique(), width)
                )
                shingles, counts = np.unique(chunk_shingles, return_counts=True)
                yield pa.record_batch(
                    {"shingle": shingles[counts > 1], "count": counts[counts > 1]}
                )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_repeated_shingles, "shingle bigint, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 2)
    )
    common_shingles = select_most_frequent(
        counts, "count", _MAX_COMMON_SHINGLES
    ).toArrow()
    return common_shingles.sort_by([("count", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set size, digest and prefix. Prefixes encode common shingles by zero-based rank."""
    width, ratio = similarity.width, similarity.ratio
    common_shingles = docs.sparkSession.sparkContext.broadcast(
        pd.Index(_find_common_shingles(docs, width))
    )

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets)
        ranks = common_shingles.value.get_indexer(shingles)
        by_rarity = map(
            np.sort,
            np.split(np.where(ranks < 0, shingles, ranks), np.cumsum(sizes)[:-1]),
        )
        slack = sizes * (ratio.denominator - ratio.numerator) // ratio.denominator
        prefixes = [
            sorted_set[:length]
            for sorted_set, length in zip(
                by_rarity, slack + 1 + slack // _SLACK_PER_EXTRA_SHINGLE
            )
        ]
        digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        columns = [sizes, digests, pa.array(prefixes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_digest", "prefix"]
        )

    signatures = docs.select(
        "doc_id",
        row_key().alias("key"),
        F.octet_length("text").alias("n_bytes"),
        map_texts(
            compute_batch_signatures,
            "n_shingles bigint, set_digest binary, prefix array<bigint>",
        ).alias("set"),
    )
    return signatures.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "key",
        "n_bytes",
        "set.*",
    )


def _build_candidate_groups(nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return distinct (``group``, ``node``) rows such that any two nodes that could match share a group.

    One group per shingle would be correct, but would compare near duplicates in hundreds of groups. Instead, each
    node picks its most frequent prefix shingle as its ``home``, and all nodes sharing a shingle are assigned to the
    highest-ranked ``home`` among them.
    """
    entries = _filter_prefix_entries(nodes, ratio)
    priority = F.struct(
        F.isnotnull("apart").alias("common"),
        "holders",
        (-F.col("shingle")).alias("rarity"),
    )
    entries_with_home = stage(
        entries.select(
            "node",
            "shingle",
            F.max(priority).over(Window.partitionBy("node")).alias("home"),
        )
    )
    shingle_groups = entries_with_home.groupBy("shingle").agg(
        F.xxhash64(F.max("home")).alias("group"), F.count("*").alias("holders")
    )
    shingle_groups = stage(shingle_groups.where(F.col("holders") > 1).drop("holders"))
    return (
        skew_join(entries_with_home, shingle_groups, "shingle")
        .select("group", "node")
        .distinct()
    )


def _filter_prefix_entries(nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each ``node`` with every prefix ``shingle`` that could be the rarest one it shares with a match."""
    size, (p, q) = F.col("n_shingles"), ratio.as_integer_ratio()

    def compute_slack(set_size: Column) -> Column:
        return integer_divide(set_size * (q - p), q)

    # A common shingle may be a hot key, so salt it by node to avoid skew and assume it is shared.
    entries = nodes.select(
        "node", size, F.posexplode("prefix").alias("place", "shingle")
    )
    entries = entries.withColumn("apart", F.when(F.col("shingle") >= 0, F.col("node")))
    shingle_window = Window.partitionBy("shingle", "apart")
    prev_size, next_size = (
        offset_fn(size).over(shingle_window.orderBy(size))
        for offset_fn in (F.lag, F.lead)
    )
    is_shared = (
        F.isnotnull("apart") | (prev_size * q >= size * p) | (size * q >= next_size * p)
    )
    # This is both the size of the smallest possible match and the minimum overlap with any match.
    min_overlap = size - compute_slack(size)
    min_prefix_overlap = F.least(
        min_overlap,
        1 + integer_divide(compute_slack(min_overlap), _SLACK_PER_EXTRA_SHINGLE),
    )
    return (
        entries.withColumn("is_shared", is_shared)
        .where("is_shared")
        .withColumn("holders", F.count("*").over(shingle_window))
        .withColumn("n_shared", F.count("*").over(Window.partitionBy("node")))
        .where(
            (F.col("n_shared") >= min_prefix_overlap)
            & (F.col("place") <= compute_slack(size))
        )
    )


def _make_tile_matcher(
    width: int, ratio: Fraction, spanning: bool
) -> Callable[[tuple, pa.Table], pa.Table]:
    def match_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile, (_, low, high) = tile.sort_by("block"), key
        nodes = tile["node"].to_numpy()
        n_left = np.count_nonzero(tile["block"].to_numpy() == low.as_py())
        left = slice(0, n_left)
        right = slice(0 if low == high else n_left, len(nodes))
        sizes, overlap = count_shared_shingles(
            tile["text"].combine_chunks(), width, left, right
        )
        # overlap / (a + b - overlap) >= p / q is equivalent to overlap * (p + q) >= (a + b) * p.
        thresholds = np.add.outer(sizes[left], sizes[right]) * ratio.numerator
        src, dst = np.nonzero(
            overlap * (ratio.numerator + ratio.denominator) >= thresholds
        )
        n_shared, dst = overlap[src, dst], dst + right.start
        src, dst, n_shared = (values[src < dst] for values in (src, dst, n_shared))
        jaccard = pa.array(n_shared / (sizes[src] + sizes[dst] - n_shared))
        if spanning:
            src, dst = _reduce_to_star_edges(src, dst, len(nodes))
            jaccard = pa.nulls(len(src), pa.float64())
        endpoints = nodes[src], nodes[dst]
        return pa.table(
            {
                "node": np.minimum(*endpoints),
                "other": np.maximum(*endpoints),
                "jaccard": jaccard,
            }
        )

    return match_tile


def _reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to fewer than ``n_nodes`` root-to-leaf edges with the same connected components."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(n_nodes))
    return roots[leaves], leaves
