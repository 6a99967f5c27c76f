"""Round-trip tests for WARC records, WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import lit, substring

from pulsegrid.llm import content_archive, warc
from tests.llm.made_up import table

EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
PAGES = [
    (1, "http://a.test/1", "<p>same</p>"),
    (7, "http://b.test/ü 7\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://a.test/no-id", "<p>same</p>"),
    (4, "http://a.test/4", None),
    (5, "http://a.test/5", ""),
    (6, "http://a.test/6", EDGE_CASE_PAYLOAD),
    (6, "http://a.test/6", EDGE_CASE_PAYLOAD),
    (-2, "http://a.test/long", "made up " * 400_000),
]
# Synthetic records of other types: one with binary content, and one with an empty block.
OTHER_RECORDS = [
    b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length: 6\r\n\r\n\xff\x00\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def pages(spark, rows=PAGES):
    return table(spark, rows, "page_id bigint, url string, html string")


def make_records_df(spark, records):
    return table(spark, zip(records), "record binary")


def count_records(df) -> Counter:
    return Counter(row.record for row in df.collect())


@pytest.fixture(scope="module")
def written(spark) -> list[bytes]:
    return [
        *count_records(warc.build_page_records(pages(spark))).elements(),
        *OTHER_RECORDS,
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_duplicate_with_highest_page_id_is_the_response(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    content_archive.write_archive(
        warc.build_page_records(pages(spark)), f"{tmp_path}/archive"
    )
    actual_rows = warc.describe_pages(
        content_archive.restore(spark, f"{tmp_path}/archive")
    ).collect()
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = {1: 7, 3: 7, None: 7, 4: 5}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if response_id else "response"
        expected[page_id, len(payload), digest, record_type, response_id] += 1
    assert Counter(row[:5] for row in actual_rows) == expected
    assert all(row.intact for row in actual_rows)


def test_archive_deduplicates_payloads_and_restores_losslessly(
    spark, tmp_path, written
):
    records = [*written, *written[:3], None, None, b"", b"ab", b"no record at all"]
    content_archive.write_archive(
        make_records_df(spark, records), f"{tmp_path}/archive"
    )
    assert count_records(
        content_archive.restore(spark, f"{tmp_path}/archive")
    ) == Counter(records)
    payloads = [
        row.payload
        for row in spark.read.parquet(f"{tmp_path}/archive/payloads").collect()
    ]
    assert (
        len(payloads) == len(set(payloads)) and EDGE_CASE_PAYLOAD.encode() in payloads
    )


@pytest.mark.parametrize("rows", [PAGES, PAGES[:2], PAGES[:1], []])
def test_page_archive_matches_record_archive(spark, tmp_path, rows):
    content_archive.write_archive(
        warc.build_page_records(pages(spark, rows)), f"{tmp_path}/records"
    )
    content_archive.write_page_archive(pages(spark, rows), f"{tmp_path}/pages")
    for name in ("headers", "payloads"):
        expected = Counter(spark.read.parquet(f"{tmp_path}/records/{name}").collect())
        assert (
            Counter(spark.read.parquet(f"{tmp_path}/pages/{name}").collect())
            == expected
        )


def test_builds_headers_without_shuffling_payloads(spark, nothing_is_small, capsys):
    captures_df = warc.build_page_captures(pages(spark).checkpoint())
    parts_df = warc.build_record_parts(
        captures_df, warc.find_duplicate_payloads(captures_df), warc.EPOCH
    )
    parts_df.drop("payload").explain("formatted")
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "payload" in columns for columns in exchange_inputs
    )


def test_records_round_trip_through_warc_files(spark, tmp_path, written):
    warc.write_files(
        make_records_df(spark, [*written, None]),
        f"{tmp_path}/files",
        records_per_file=3,
    )
    (tmp_path / "files" / "plain.warc").write_bytes(b"".join(written))
    (tmp_path / "files" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, written))
    )
    assert count_records(warc.read_files(spark, f"{tmp_path}/files")) == Counter(
        written * 3
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path, written):
    block = b"made up " * 2**21
    large_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(block),
        block,
    )
    records = [large_record, *written]
    warc.write_files(make_records_df(spark, records).coalesce(1), f"{tmp_path}/files")
    (file,) = (tmp_path / "files").glob("part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert file.name.endswith(".warc.gz") and Counter(filter(None, members)) == Counter(
        records
    )
    assert count_records(warc.read_files(spark, f"{tmp_path}/files")) == Counter(
        records
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(OTHER_RECORDS[0][:-3])
    with pytest.raises(
        PythonException, match="cut.warc has a record of the wrong length"
    ):
        warc.read_files(spark, str(tmp_path)).collect()


def test_corrupted_payload_raises(spark, tmp_path):
    content_archive.write_archive(
        make_records_df(spark, OTHER_RECORDS), f"{tmp_path}/sound"
    )
    spark.read.parquet(f"{tmp_path}/sound/headers").write.parquet(
        f"{tmp_path}/altered/headers"
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/sound/payloads")
    payloads_df.withColumn("payload", lit(b"made up")).write.parquet(
        f"{tmp_path}/altered/payloads"
    )
    with pytest.raises(SparkRuntimeException, match="missing or damaged"):
        content_archive.restore(spark, f"{tmp_path}/altered").collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(content_archive, "_digest", lambda: substring("payload", 1, 0))
    with pytest.raises(SparkRuntimeException, match="differ"):
        content_archive.write_archive(
            make_records_df(spark, OTHER_RECORDS), f"{tmp_path}/archive"
        )
    assert not (tmp_path / "archive").exists()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    content_archive.write_archive(
        warc.build_page_records(pages(spark, [])), f"{tmp_path}/archive"
    )
    warc.write_files(
        content_archive.restore(spark, f"{tmp_path}/archive"), f"{tmp_path}/files"
    )
    assert (
        warc.describe_pages(warc.read_files(spark, f"{tmp_path}/files")).collect() == []
    )
