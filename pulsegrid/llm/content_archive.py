"""A content-addressed archive of WARC records, stored as two Parquet tables in one folder.

* `payloads` stores the deduplicated payloads, keyed by SHA-256 `digest`.
* `headers` stores each record's exact header and trailer bytes, along with its payload digest.

Joining the tables on `digest` reconstructs every record byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, sha2, unhex, when

from pulsegrid.functions.expressions import prevent_inlining
from pulsegrid.llm import warc
from pulsegrid.llm.joins import salted_join
from pulsegrid.llm.key_filter import split_by_bloom_filter
from pulsegrid.sources.storage import checkpoint, staged

_HEADERS_SCHEMA = "header binary, trailer binary, digest binary"
_PAYLOADS_SCHEMA = "digest binary, payload binary"
# Archives are written once and retained, which justifies a compression level above the default.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
}


def write_archive(records: DataFrame, folder: str) -> None:
    """Atomically write every binary `record` to a new archive.

    Null, duplicate and malformed records are preserved as is. Payloads that share a digest are
    compared byte for byte before deduplication, and a mismatch raises an error.
    """
    spark = records.sparkSession
    record_parts = warc.split_records(
        records.select(prevent_inlining(col("record")).alias("record"))
    )
    record_parts = record_parts.withColumn("digest", _digest())
    with staged(spark, folder) as staging_dir:
        _write(record_parts.drop("payload"), f"{staging_dir}/headers")
        duplicates = (
            _read_headers(spark, staging_dir)
            .groupBy("digest")
            .count()
            .filter("count > 1")
        )
        payloads = _deduplicate_payloads(record_parts, checkpoint(duplicates)).filter(
            "payload IS NOT NULL"
        )
        _write(payloads, f"{staging_dir}/payloads")


def write_page_archive(
    pages: DataFrame, folder: str, captured_at: str = warc.EPOCH
) -> None:
    """Write pages to a new archive without assembling their WARC records.

    Equivalent to calling `write_archive` on the output of `warc.build_page_records`. Headers are
    derived from digests and sizes, which keeps page content out of joins.
    """
    spark = pages.sparkSession
    captures = warc.build_page_captures(pages)
    duplicates = warc.find_duplicate_payloads(captures)
    with staged(spark, folder) as staging_dir:
        headers = warc.build_record_parts(captures, duplicates, captured_at).drop(
            "payload"
        )
        _write(headers, f"{staging_dir}/headers")
        # Revisit records and empty pages share the same empty payload.
        empty_payload = _read_headers(spark, staging_dir).filter(
            col("digest") == warc.EMPTY_DIGEST
        )
        empty_payload = empty_payload.select(
            "digest", lit(b"").alias("payload")
        ).distinct()
        payloads = _deduplicate_payloads(captures.filter("size > 0"), duplicates).union(
            empty_payload
        )
        _write(payloads, f"{staging_dir}/payloads")


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct every `record` in the archive. A missing or corrupt payload raises an error."""
    headers = _read_headers(spark, folder)
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    record_parts = salted_join(
        headers, payloads, "digest", headers.groupBy("digest").count(), "left"
    )
    digest_matches = _digest().eqNullSafe(col("digest"))
    payload = _validate_payload(
        col("payload"), digest_matches, "are missing or damaged"
    )
    return record_parts.select(concat("header", payload, "trailer").alias("record"))


def _deduplicate_payloads(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return one `payload` per `digest`, shuffling only rows whose digest may be in `repeated`."""
    candidates, unique_payloads = split_by_bloom_filter(
        df.select("digest", "payload"), repeated.select("digest")
    )
    validated_payload = _validate_payload(
        F.min("payload"), F.min("payload").eqNullSafe(F.max("payload")), "differ"
    )
    return unique_payloads.union(
        candidates.groupBy("digest").agg(validated_payload.alias("payload"))
    )


def _write(df: DataFrame, path: str) -> None:
    df.write.options(**_COMPRESSION_OPTIONS).parquet(path)


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_HEADERS_SCHEMA).parquet(f"{folder}/headers")


def _digest() -> Column:
    return unhex(sha2("payload", 256))


def _validate_payload(payload: Column, is_valid: Column, reason: str) -> Column:
    message = concat(
        lit("The bytes under the digest "), F.hex("digest"), lit(f" {reason}.")
    )
    return when(is_valid, payload).otherwise(raise_error(message))
