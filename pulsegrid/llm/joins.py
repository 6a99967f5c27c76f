"""Join helpers that handle skewed keys and tables too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pulsegrid.llm.key_filter import split_by_bloom_filter
from pulsegrid.sources.storage import checkpoint

MOST_BROADCAST_BYTES = 16 * 2**20
# Approximate size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64

# Any key outside the N most frequent keys accounts for less than 1/N of the rows.
MAX_SALTED_KEYS = 20_000
ROWS_PER_SALT = 256
MAX_SALT_BUCKETS = 4096


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint only if its measured size is within the limit."""
    df = checkpoint(df)
    return broadcast(df) if _is_broadcastable(df, row_bytes) else df


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all key columns.

    If `keys` is too large to broadcast, a Bloom filter drops nearly all unmatched rows before the
    shuffle.
    """
    keys = checkpoint(keys)
    if _is_broadcastable(keys, NARROW_ROW_BYTES):
        return df.join(broadcast(keys), keys.columns, "semi")
    candidates, _ = split_by_bloom_filter(df, keys)
    return candidates.join(keys, keys.columns, "semi")


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded_ids` on `doc_id`, preserving column order.

    The join is null-safe, so a null in `excluded_ids` removes rows with a null id. If the ids are
    too large to broadcast, the documents are read twice so that few retained rows are shuffled.
    """
    excluded_ids = checkpoint(excluded_ids.select("doc_id")).alias("unwanted")
    join_condition = expr("kept.doc_id <=> unwanted.doc_id")
    if _is_broadcastable(excluded_ids, NARROW_ROW_BYTES):
        return documents.alias("kept").join(
            broadcast(excluded_ids), join_condition, "anti"
        )
    candidates, unmatched = split_by_bloom_filter(documents, excluded_ids)
    return unmatched.union(
        candidates.alias("kept").join(excluded_ids, join_condition, "anti")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join a lookup table with one row per key: a broadcast join if small, otherwise salted."""
    lookup_df = checkpoint(lookup_df)
    if _is_broadcastable(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, df.groupBy(key).count(), how)


def join_wide_table(
    requests: DataFrame, wide_df: DataFrame, key: str, request_bytes: int
) -> DataFrame:
    """Join narrow `requests` to a wide table with one row per key.

    The requests are broadcast if small enough. Otherwise hot keys are salted, so that no single
    task has to produce every copy of a wide row.
    """
    requests = checkpoint(requests)
    if _is_broadcastable(requests, request_bytes):
        return broadcast(requests).join(wide_df, key)
    return salted_join(requests, wide_df, key, requests.groupBy(key).count())


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their rows across tasks.

    `counts` gives the `count` of rows per key. The lookup row for a hot key is replicated once per
    salt. A row's salt is a hash of its content, so partitioning is deterministic on task retries.
    """
    bucket_count = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALT_BUCKETS))
    hot_keys = counts.filter(col("count") > ROWS_PER_SALT).orderBy(desc("count"), key)
    hot_keys = hot_keys.limit(MAX_SALTED_KEYS).select(
        col(key).alias("_key"), bucket_count.alias("_n")
    )
    hot_keys = broadcast(checkpoint(hot_keys))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, col(key).eqNullSafe(col("_key")), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_n")

    n_salts = coalesce("_n", lit(1))
    salted = with_salt(df, pmod(xxhash64(*df.columns), n_salts))
    replicated = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MOST_BROADCAST_BYTES
