"""Shard a corpus using a fixed number of virtual slots.

Each record is hashed to one of a few thousand virtual slots, and that assignment is stable. A small persisted map
assigns each virtual slot to a shard. Rebalancing the shards by size, or changing the shard count, only writes a new
version of that map, so only the records in reassigned virtual slots have to move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.columns import digest, text_or_empty
from tieout.llm.tables import lookup_join, read_corpus
from tieout.operators.frames import create_literal_df
from tieout.operators.running_totals import running_totals
from tieout.workspace import list_paths, resolve_output_folder

SHARDS = 16
VIRTUAL_SLOTS = 8192

# A virtual slot with over this multiple of the mean row count indicates skew rather than random variation.
_HOT_SLOT_FACTOR = 20
_MAP_SCHEMA = (
    "virtual_slot int, shard int, first_slot bigint, n_rows bigint, n_bytes bigint"
)


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned storage for a slot-to-shard map, in ``version=N`` folders. Only committed versions are listed."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        return self._numbers("/_SUCCESS")

    def read(self, version: int) -> DataFrame:
        """Read each ``virtual_slot``'s ``shard``, offset in that shard (``first_slot``), ``n_rows`` and ``n_bytes``."""
        return self.spark.read.schema(_MAP_SCHEMA).parquet(
            f"{self.path}/version={version}"
        )

    def add(self, slot_map: DataFrame) -> int:
        version = max(self._numbers(""), default=0) + 1
        writer = slot_map.coalesce(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/version={version}")
        return version

    def _numbers(self, marker: str) -> list[int]:
        paths = list_paths(self.spark, f"{self.path}/version=*{marker}")
        return sorted(
            int(path.removesuffix(marker).rpartition("=")[2]) for path in paths
        )


def assign_shards(
    docs: DataFrame,
    n_shards: int = SHARDS,
    map_dir: str | None = None,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, overwriting columns of the same name.

    ``size`` is the text's length in UTF-8 bytes plus one, and shards are balanced by total size. ``slot`` is the
    row's contiguous, zero-based position in its shard. A new version of the slot map is written to ``map_dir``.
    If a previous version exists, virtual slots are reassigned only until all shards are within ``tolerance`` of
    the mean size.

    A null text is treated as empty and a null id is hashed like any other. Id and text are hashed together, so
    rows that share only one of them are spread out. Rows that share both get the same virtual slot, unless they
    make it a hot slot, in which case they are salted across the following slots. Empty input gives no rows and a
    map that assigns the virtual slots round-robin.
    """
    if not 0 < n_shards <= virtual_slots:
        raise ValueError(
            "The number of shards must be between 1 and the number of virtual slots."
        )
    store = SlotMapStore(
        docs.sparkSession, resolve_output_folder(docs.sparkSession, map_dir)
    )
    slotted = docs.withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("long") + 1,
            "text_crc32": F.crc32(text_or_empty()),
            "virtual_slot": F.pmod(
                F.xxhash64("doc_id", text_or_empty()), F.lit(virtual_slots)
            ).cast("int"),
        }
    )
    n_rows, n_bytes = _compute_slot_loads(slotted, virtual_slots)
    if len(
        hot_slots := np.flatnonzero(n_rows > _HOT_SLOT_FACTOR * max(n_rows.mean(), 1))
    ):
        is_hot = F.col("virtual_slot").isin(hot_slots.tolist())
        slotted = slotted.filter(~is_hot).union(
            _salt_duplicates(slotted.filter(is_hot), virtual_slots)
        )
        n_rows, n_bytes = _compute_slot_loads(slotted, virtual_slots)

    assignments = rebalance(
        _load_latest_assignments(store, virtual_slots), n_bytes, n_shards, tolerance
    )
    start_offsets = []
    shard_row_counts = [0] * n_shards
    for shard, row_count in zip(assignments, n_rows):
        start_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    entries = zip(range(virtual_slots), assignments, start_offsets, n_rows, n_bytes)
    slot_map = store.read(
        store.add(create_literal_df(docs.sparkSession, entries, _MAP_SCHEMA))
    )

    slot_lookup = slot_map.select(
        "virtual_slot", "shard", F.col("first_slot").alias("slot")
    )
    rank = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    )
    return lookup_join(slotted, F.col("virtual_slot"), slot_lookup).withColumn(
        "slot", F.col("slot") + rank - 1
    )


def rebalance(
    assignments: np.ndarray, n_bytes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Return a size-balanced slot-to-shard mapping with few changes to ``assignments``, where -1 means unassigned."""
    assignments = np.where(assignments < n_shards, assignments, -1)
    unused_slots = np.flatnonzero((assignments < 0) & (n_bytes == 0))
    assignments[unused_slots] = unused_slots % n_shards
    loads = np.bincount(
        assignments[assignments >= 0], n_bytes[assignments >= 0], n_shards
    ).astype(np.int64)
    for slot in sorted(
        np.flatnonzero(assignments < 0), key=lambda slot: -n_bytes[slot]
    ):
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += n_bytes[slot]

    mean = loads.mean()
    while np.abs(loads - mean).max() > tolerance * mean:
        target_shard = loads.argmin()
        # Each such move reduces the load gap between two shards, so the loop terminates.
        movable = np.flatnonzero(
            (n_bytes > 0) & (n_bytes < loads[assignments] - loads[target_shard])
        )
        if not len(movable):
            break
        source_shard = assignments[movable[loads[assignments[movable]].argmax()]]
        movable = movable[assignments[movable] == source_shard]
        slot = movable[
            np.abs(
                n_bytes[movable]
                - min(loads[source_shard] - mean, mean - loads[target_shard])
            ).argmin()
        ]
        assignments[slot] = target_shard
        loads[source_shard] -= n_bytes[slot]
        loads[target_shard] += n_bytes[slot]
    return assignments


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def shard_assignment(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Return each document's position in sixteen size-balanced shards, with a checksum of its text."""
    return assign_shards(read_corpus(spark, data_dir), map_dir=map_dir).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _compute_slot_loads(slotted: DataFrame, virtual_slots: int) -> np.ndarray:
    """Return the row count and total bytes of each virtual slot."""
    loads = np.zeros((2, virtual_slots), np.int64)
    for slot, *load in (
        slotted.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
    ):
        loads[:, slot] = load
    return loads


def _salt_duplicates(slotted: DataFrame, virtual_slots: int) -> DataFrame:
    """Offset the virtual slot of a record's n-th duplicate by n.

    Identical rows are aggregated to a count and exploded again, so they are never all shuffled to one partition.
    """
    record_key = F.struct("doc_id", "size", "text_crc32").alias("record")
    row_counts = (
        slotted.select(record_key, F.struct("*").alias("row"))
        .groupBy("record", "row")
        .count()
    )
    salt_ranges = running_totals(
        row_counts, [digest(F.to_json("row"))], {"end": "count"}, by=["record"]
    )
    first_salt = F.col("end") - F.col("count")
    last_salt = F.col("end") - 1
    chunks = salt_ranges.withColumn(
        "first", F.explode(F.sequence(first_salt, last_salt, F.lit(virtual_slots)))
    )
    salts = F.sequence("first", F.least(F.col("first") + virtual_slots - 1, last_salt))
    n_partitions = int(slotted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = chunks.repartition(n_partitions, "record", "first").withColumn(
        "number", F.explode(salts)
    )
    salted_slot = ((F.col("row.virtual_slot") + F.col("number")) % virtual_slots).cast(
        "int"
    )
    return exploded.select(
        F.col("row").withField("virtual_slot", salted_slot).alias("row")
    ).select("row.*")


def _load_latest_assignments(store: SlotMapStore, virtual_slots: int) -> np.ndarray:
    if not (versions := store.versions()):
        return np.full(virtual_slots, -1)
    slot_map = store.read(versions[-1]).toArrow().sort_by("virtual_slot")
    if slot_map.num_rows != virtual_slots:
        raise ValueError(
            f"The map in {store.path} has {slot_map.num_rows} virtual slots, and their number is fixed."
        )
    return slot_map["shard"].to_numpy()
