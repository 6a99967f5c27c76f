"""Pack document chunks into as few training sequences as possible with best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsegrid.sources.storage import checkpoint

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

_CHUNK_KEY_COLUMNS = ("doc_id", "piece", "length")
_SEQUENCE_BITS = 32


def pack_chunks(
    chunks: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pieces_per_pool: int = 16_384
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in it, replacing any such existing columns.

    Chunks have a `doc_id`, a `piece` number and a `length` from 1 to `max_tokens`; any other length
    raises an error. Other columns are passed through, and duplicate rows are packed separately.

    Chunks are hashed into partitions of about `pieces_per_pool` rows, each packed by one task.
    Every partition has the corpus's length distribution, so partitioning only wastes space in the
    last sequence of each.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    has_valid_length = col("length").between(1, max_tokens)
    n_chunks, n_valid = chunks.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces are not 1 to {max_tokens} tokens long."
        )

    def pack_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table, [(name, "ascending") for name in _CHUNK_KEY_COLUMNS]
        ).to_numpy()
        lengths = table["length"].to_numpy()[order].tolist()
        sequence_ids, offsets = np.zeros((2, len(table)), dtype=np.int64)
        first_id = key[0].as_py() << _SEQUENCE_BITS
        for sequence_id, bin_items in enumerate(
            best_two_fit(lengths, max_tokens), first_id
        ):
            offset = 0
            for item in bin_items:
                sequence_ids[order[item]], offsets[order[item]] = sequence_id, offset
                offset += lengths[item]
        table = table.drop_columns("_pool").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return table.append_column("offset", pa.array(offsets))

    n_partitions = max(1, math.ceil(n_chunks / pieces_per_pool))
    partition_id = pmod(xxhash64(*_CHUNK_KEY_COLUMNS), lit(n_partitions)).cast("int")
    partitioned = chunks.withColumn("_pool", partition_id).repartitionById(
        n_partitions, "_pool"
    )
    schema = StructType(partitioned.drop("_pool").schema.fields)
    schema = schema.add("sequence_id", "long").add("offset", "long")
    return partitioned.groupBy("_pool").applyInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with concatenated `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's items as indices into `lengths`. Ties are broken by input order.

    A bin is filled greedily with the longest item that fits. Its shortest item is then swapped for
    two unpacked items, if any pair fills the freed space more tightly.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        bin_items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            bin_items.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[bin_items[-1]]
        if (
            remaining
            and len(bin_items) > 1
            and sum(pair := unpacked.best_pair(remaining + shortest)) > shortest
        ):
            unpacked.put_back(bin_items.pop(), shortest)
            bin_items += map(unpacked.take, pair)
        yield bin_items


class _UnpackedItems:
    """Unpacked items indexed by length. `lengths` holds the distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = {}
        for item in reversed(range(len(lengths))):
            self._items.setdefault(lengths[item], []).append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int:
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill `capacity`, or `()` if no pair fits.

        Ties go to the most balanced pair, which saves short items for small gaps.
        """
        best = ()
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low <= high:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > capacity:
                high -= 1
                continue
            if short + long >= sum(best) and (
                low < high or len(self._items[short]) > 1
            ):
                best = long, short
            low += 1
        return best

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
