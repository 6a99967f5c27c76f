"""Hash sharding with a fixed number of virtual slots.

Each document hashes permanently to one of thousands of slots. A small versioned map assigns slots
to shards. Rebalancing updates that map, so it moves whole slots and leaves the rest in place.

Duplicate texts share a slot, and therefore a shard. To limit skew, a text whose duplicates alone
would fill half a shard is distributed by `doc_id` instead.
"""

import heapq
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from pulsegrid.llm.joins import lookup_join
from pulsegrid.sources.storage import exists, write_if_absent
from pulsegrid.sources.tables import create_local_dataframe

RECORD_OVERHEAD_BYTES = 16

_SLOT_MAP_SCHEMA = (
    "version int, n_shards int, shards array<int>, spread_texts array<bigint>"
)
# Each slot is split into this many buckets for row numbering, so separate tasks can sort them.
_BUCKETS_PER_SLOT = 16


@dataclass(frozen=True)
class SlotMap:
    """Maps slot i to shard `shards[i]`. `spread_texts` holds the hashes of the skewed texts."""

    version: int
    n_shards: int
    shards: list[int]
    spread_texts: list[int]

    def virtual_slot(self) -> Column:
        """Compute a row's slot from `doc_id` and `text`. Null text is treated as empty."""
        text_hash = _text_hash()
        key = when(text_hash.isin(self.spread_texts), xxhash64("doc_id")).otherwise(
            text_hash
        )
        return pmod(key, lit(len(self.shards))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        return from_json(lit(str(self.shards)), "array<int>")[virtual_slot]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version under `directory`. Raises `FileExistsError` if it already exists."""
        path = f"{directory}/{self.version}"
        if not write_if_absent(
            create_local_dataframe(spark, [asdict(self)], _SLOT_MAP_SCHEMA), path
        ):
            raise FileExistsError(path)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        versions = spark.read.schema(_SLOT_MAP_SCHEMA).parquet(
            f"{directory}/{version or '[0-9]*'}"
        )
        return cls(**versions.orderBy(desc("version")).first().asDict())


def record_size() -> Column:
    """Return a row's size in bytes: the UTF-8 length of `text` (0 if null) plus fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def plan_shards(documents: DataFrame, n_shards: int, n_slots: int = 8192) -> SlotMap:
    """Build version 1 of a slot map that gives every shard nearly the same number of bytes."""
    _validate_shard_count(n_shards, n_slots)
    total_bytes = documents.agg(F.sum(record_size())).first()[0] or 0
    groups = documents.groupBy(_text_hash().alias("text_hash"))
    groups = groups.agg(count("*").alias("n"), F.sum(record_size()).alias("size"))
    # Safe to collect: fewer than 2 * n_shards groups can be this large.
    oversized = groups.filter(
        (col("n") > 1) & (col("size") > total_bytes / n_shards / 2)
    )
    skewed_hashes = sorted(row.text_hash for row in oversized.collect())
    unassigned_map = SlotMap(0, n_shards, [n_shards] * n_slots, skewed_hashes)
    return rebalance(unassigned_map, documents)


def rebalance(
    slot_map: SlotMap,
    documents: DataFrame,
    n_shards: int | None = None,
    tolerance: float = 0.002,
) -> SlotMap:
    """Return the next map version, balanced for `documents` and an optional new shard count.

    Slots from removed shards are assigned to the least-loaded shards, largest first. Slots then
    move from the most-loaded shard to the least-loaded until the two differ by at most `tolerance`
    times the mean load, or no move would reduce the gap.
    """
    n_shards = n_shards or slot_map.n_shards
    _validate_shard_count(n_shards, len(slot_map.shards))
    sizes = np.zeros(len(slot_map.shards), dtype=np.int64)
    shards = np.array(slot_map.shards)
    for slot, size in (
        documents.groupBy(slot_map.virtual_slot()).agg(F.sum(record_size())).collect()
    ):
        sizes[slot] = size
    _place_unassigned_slots(shards, sizes, n_shards)
    _balance_shards(shards, sizes, n_shards, tolerance)
    return replace(
        slot_map,
        version=slot_map.version + 1,
        n_shards=n_shards,
        shards=shards.tolist(),
    )


def with_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `size`, `virtual_slot` and `shard` columns."""
    df = documents.withColumns(
        {"size": record_size(), "virtual_slot": slot_map.virtual_slot()}
    )
    return df.withColumn("shard", slot_map.shard(col("virtual_slot")))


def with_positions(sharded: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based `position` within each shard to the output of `with_shards`.

    Rows in a slot are consecutive, and rows with null or duplicate ids each get a unique position.
    The per-shard window only sums bucket counts, so no task has to sort an entire shard.
    """
    bucket_in_slot = pmod(F.hash("doc_id"), lit(_BUCKETS_PER_SLOT))
    bucket = (col("virtual_slot") * _BUCKETS_PER_SLOT + bucket_in_slot).alias("part")
    df = sharded.select(struct("*").alias("row"), bucket)
    counts = df.groupBy(col("row.shard").alias("shard"), "part").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    df = lookup_join(df, counts.select("part", offset.alias("first")), "part")
    rank = row_number().over(Window.partitionBy("part").orderBy("row.doc_id"))
    row_with_position = col("row").withField("position", col("first") + rank - 1)
    return df.select(row_with_position.alias("row")).select("row.*")


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet table, partitioned by shard and sorted by slot."""
    if exists(documents.sparkSession, path):
        raise FileExistsError(path)
    sort_columns = "shard", "virtual_slot", "doc_id"
    sharded = with_shards(documents, slot_map).repartitionByRange(*sort_columns)
    write_if_absent(
        sharded.sortWithinPartitions(*sort_columns), path, partition_by="shard"
    )


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _validate_shard_count(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots make 1 to {n_slots} shards, not {n_shards}.")


def _place_unassigned_slots(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> None:
    is_assigned = shards < n_shards
    loads = np.bincount(shards[is_assigned], sizes[is_assigned], n_shards).tolist()
    load_heap = sorted(zip(loads, range(n_shards)))
    for slot in sorted(
        np.flatnonzero(~is_assigned & (sizes > 0)), key=lambda slot: -sizes[slot]
    ):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], int(shards[slot])))
    # Assign empty slots round-robin so that future documents are also evenly distributed.
    empty_slots = np.flatnonzero(~is_assigned & (sizes == 0))
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards


def _balance_shards(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    while True:
        loads = np.bincount(shards, sizes, n_shards)
        gap = np.ptp(loads)
        candidates = np.flatnonzero(
            (shards == loads.argmax()) & (sizes > 0) & (sizes < gap)
        )
        if gap <= tolerance * loads.mean() or not len(candidates):
            return
        target_size = min(loads.max() - loads.mean(), loads.mean() - loads.min())
        shards[candidates[np.abs(sizes[candidates] - target_size).argmin()]] = (
            loads.argmin()
        )
