"""What the text operators leave on an executor. All texts are made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lpad, repeat

import corpus_pipeline
from pulsegrid.llm import memory


def test_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    for batch in memory.with_memory_release(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]


@pytest.mark.parametrize("setting, most_bytes", [("64m", 8 * 2**20), ("1m", 2 * 2**20)])
def test_stage_limits_arrow_batch_size_without_truncating_texts(
    spark, setting, most_bytes
):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_SETTING, setting)
    text = repeat(lpad(col("id").cast("string"), 5, " "), 2000)
    docs_df = session.range(0, 3000, 1, 1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    corpus_pipeline.pack_sequences(session, docs_df, "")
    batch_sizes = [
        row.n for row in docs_df.mapInArrow(measure_batch_sizes, "n bigint").collect()
    ]
    assert sum(batch_sizes) == 3000 * 10_000 and max(batch_sizes) <= most_bytes
