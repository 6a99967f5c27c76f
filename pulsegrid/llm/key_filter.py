"""A blocked Bloom filter, stored as a bounded-size table, to avoid needlessly shuffling wide rows.

Each key sets a few bits in one block, so a row is tested by one broadcast join on its block. See
Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from pulsegrid.sources.storage import checkpoint

# The size of Spark's bitmaps. At the maximum block count, a filter takes 64 MB.
_BLOCK_BITS = 32_768
MOST_BLOCKS = 16_384
_BITS_PER_KEY, _PROBES = 16, 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` on all key columns and rows that cannot.

    Each row goes to exactly one output, unchanged and without a shuffle. Matching is null-safe.
    The false positive rate is about 1 in 400 for up to 33 million keys; beyond that, the filter
    stops growing and the rate rises. `keys` is read twice, so it should be materialized.
    """
    n_blocks = min(keys.count() * _BITS_PER_KEY // _BLOCK_BITS + 1, MOST_BLOCKS)
    block, bits = _get_bit_positions([keys[name] for name in keys.columns], n_blocks)
    key_bits = keys.select(block.alias("block"), explode(array(*bits)).alias("bit"))
    blocks = checkpoint(
        key_bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap"))
    )

    # Cast to the key types, since equal values of different types hash differently.
    block, bits = _get_bit_positions(
        [df[key.name].cast(key.dataType) for key in keys.schema], n_blocks
    )
    might_match = reduce(
        and_, (_is_bit_set(blocks["bitmap"], bit) for bit in bits)
    ).eqNullSafe(True)
    joined = df.join(broadcast(blocks), block == blocks["block"], "left")
    helper_cols = blocks["block"], blocks["bitmap"]
    return joined.filter(might_match).drop(*helper_cols), joined.filter(
        ~might_match
    ).drop(*helper_cols)


def _get_bit_positions(key: list[Column], n_blocks: int) -> tuple[Column, list[Column]]:
    bits = [
        pmod(xxhash64(*key, lit(probe)), lit(_BLOCK_BITS)) for probe in range(_PROBES)
    ]
    return pmod(xxhash64(*key), lit(n_blocks)), [bit.cast("int") for bit in bits]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3) + 1, lit(1))
    return bit_get(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
