"""Build and parse WARC 1.1 records as a binary column, and read and write WARC files."""

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    translate,
    unhex,
    when,
)

from pulsegrid.functions.expressions import prevent_inlining
from pulsegrid.llm.joins import lookup_join
from pulsegrid.sources.storage import change_suffix, checkpoint, staged

EPOCH = "1970-01-01T00:00:00Z"
EMPTY_DIGEST = hashlib.sha256(b"").digest()

_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
# Three times as fast as the default level, at the cost of files that are a few percent larger.
_GZIP_LEVEL = 4
_DIGEST_ROW_BYTES = 256
_RECORDS_PER_BATCH = 256


def build_page_records(pages: DataFrame, captured_at: str = EPOCH) -> DataFrame:
    """Build one WARC `record` per row of `page_id`, `url` and `html`, with the HTML as payload.

    Payloads are deduplicated: the page with the highest id becomes a response record, and the rest
    become revisit records that reference it and omit the payload. Null ids rank lowest, null HTML
    is treated as empty, null URLs become `about:blank`, and duplicate rows yield identical records.
    """
    captures = build_page_captures(pages)
    parts = build_record_parts(captures, find_duplicate_payloads(captures), captured_at)
    return parts.select(concat("header", "payload", "trailer").alias("record"))


def build_page_captures(pages: DataFrame) -> DataFrame:
    """Return each page's `payload`, its SHA-256 `digest` and the metadata for its WARC header."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", _target_uri().alias("uri"), payload.alias("payload")
    )
    captures = captures.withColumns(
        {
            "sha256": sha2("payload", 256),
            "sha1": F.sha1("payload"),
            "size": length("payload"),
        }
    )
    capture_key = F.md5(concat_ws(" ", "page_id", "uri", "sha256"))
    return captures.withColumns({"name": capture_key, "digest": unhex("sha256")}).drop(
        "sha256"
    )


def find_duplicate_payloads(captures: DataFrame) -> DataFrame:
    """Return the `digest` of each duplicated payload and the capture chosen as its `original`."""
    original = F.max(struct("page_id", "name", "uri")).alias("original")
    payload_counts = captures.groupBy("digest").agg(original, count("*").alias("n"))
    return checkpoint(payload_counts.filter("n > 1").drop("n"))


def build_record_parts(
    captures: DataFrame, duplicate_payloads: DataFrame, captured_at: str
) -> DataFrame:
    """Build the `header`, `payload`, `trailer` and payload `digest` of each capture's record.

    No other column depends on the payload after the join, so dropping it avoids shuffling it.
    """
    row_bytes = octet_length("original.uri") + _DIGEST_ROW_BYTES
    captures = lookup_join(captures, duplicate_payloads, "digest", "left", row_bytes)

    is_revisit = coalesce(col("original.name") != col("name"), lit(False))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("name")),
        "WARC-Date": captured_at,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original.name"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return captures.select(
        concat(_build_header("WARC/1.1", fields), http_header).alias("header"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        lit(_BLANK_LINE.encode()).alias("trailer"),
        when(is_revisit, lit(EMPTY_DIGEST)).otherwise(col("digest")).alias("digest"),
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each `record` losslessly into `header`, `payload` and `trailer`.

    The header includes the HTTP header, if any. Malformed records are split at arbitrary offsets
    without losing bytes, and a null record yields three nulls.
    """
    record_str = col("record").cast("string")
    size = length("record")
    separator_length = len(_BLANK_LINE)
    is_http = lower(get_header_field(col("record"), "Content-Type")).startswith(
        "application/http"
    )
    header = when(is_http, substring_index(record_str, _BLANK_LINE, 2))
    header = header.otherwise(substring_index(record_str, _BLANK_LINE, 1))
    payload_end = greatest(size - separator_length, lit(0))
    payload_start = least(octet_length(header) + separator_length, payload_end)
    return records.select(
        "record", payload_start.alias("start"), payload_end.alias("end")
    ).selectExpr(
        "substring(record, 1, start) AS header",
        "substring(record, start + 1, end - start) AS payload",
        "substring(record, end + 1) AS trailer",
    )


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of field `name` in the record's WARC header, or null if it is absent."""
    header = substring_index(record.cast("string"), _BLANK_LINE, 1)
    pattern = lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)")
    return get(regexp_extract_all(header, pattern, 1), 0)


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from `build_page_records` output, resolving revisits to responses.

    The output columns are `page_id`, `payload_bytes`, `payload_digest` (base32 SHA-1),
    `record_type`, `refers_to` (the page id of a revisit's response), `url` and `intact`. Size and
    digest are computed from the stored payload; `intact` is true if that payload exists and matches
    the declared digest.
    """
    header = col("header")
    captures = split_records(records).select(
        get_header_field(header, "Page-ID").try_cast("bigint").alias("page_id"),
        get_header_field(header, "WARC-Type").alias("record_type"),
        get_header_field(header, "WARC-Target-URI").alias("url"),
        get_header_field(header, "WARC-Record-ID").alias("record_id"),
        get_header_field(header, "WARC-Refers-To").alias("original_id"),
        get_header_field(header, "WARC-Payload-Digest").alias("declared"),
        struct(length("payload").alias("size"), F.sha1("payload").alias("sha1")).alias(
            "own"
        ),
    )
    captures = checkpoint(captures)
    originals = captures.select(col("record_id").alias("original_id"), "page_id", "own")
    originals = originals.join(
        captures.select("original_id").distinct(), "original_id", "semi"
    )
    originals = originals.groupBy("original_id").agg(
        F.max("page_id").alias("refers_to"), F.max("own").alias("original")
    )
    payload_metadata = when(col("original_id").isNull(), col("own")).otherwise(
        col("original")
    )
    digest = _base32(payload_metadata["sha1"])
    return lookup_join(
        captures, originals, "original_id", "left", _DIGEST_ROW_BYTES
    ).select(
        "page_id",
        payload_metadata["size"].cast("bigint").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        (col("declared") == concat(lit("sha1:"), digest))
        .eqNullSafe(True)
        .alias("intact"),
    )


def write_files(
    records: DataFrame, output_dir: str, records_per_file: int = 5000
) -> None:
    """Atomically write the non-null `record` values to a new directory of `.warc.gz` files.

    Each record is a separate gzip member, as the standard recommends, so that an index can provide
    random access within a file.
    """
    members = records.select(prevent_inlining(col("record")).alias("record")).dropna()
    members = members.mapInArrow(_compress_records, "member binary")
    writer = members.select(col("member").cast("string")).write
    with staged(records.sparkSession, output_dir) as staging_dir:
        # The text writer copies bytes unchanged. The line separator restores each member's last byte.
        writer.option("maxRecordsPerFile", records_per_file).text(
            staging_dir, "none", lineSep="\0"
        )
        change_suffix(records.sparkSession, staging_dir, ".txt", ".warc.gz")


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every `record` from a directory of plain or gzipped WARC files; fail on corrupt files."""
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(_parse_files, "record binary")


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in batched(batch["record"], _RECORDS_PER_BATCH):
            members = [_gzip_without_last_byte(record.as_py()) for record in records]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    non-zero for records of 16 MiB or more, so an empty member is appended and stripped instead.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (
        member[:-1] if member.endswith(b"\0") else member + _gzip_without_last_byte(b"")
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek().startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            for records in batched(
                _read_records(stream, path.as_py()), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _read_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            raise ValueError(f"{path} has no valid WARC header at {header[:80]!r}.")
        block = stream.read(int(length_match[1]))
        trailer = stream.read(len(_BLANK_LINE))
        if trailer != _BLANK_LINE.encode():
            raise ValueError(
                f"{path} has a record of the wrong length at {header[:200]!r}."
            )
        yield header + block + trailer


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialise a header to bytes, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END)).cast("binary")


def _target_uri() -> Column:
    uri = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(md5: Column) -> Column:
    """Format an MD5 hash as a name-based UUID, so record ids are stable across task retries."""
    return regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every 10 hex digits to 8 base32 digits."""
    parts = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 40, 10)
    )
    return translate(concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)
