"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the warehouse directory. All but the
last only filter rows. Null or empty texts are dropped by the quality filter, and duplicate rows
are reduced to one.

Each stage lowers the session's Arrow batch size for its computation. `run` restores the setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pulsegrid.llm.decontamination import to_completion_items, decontaminate
from pulsegrid.llm.jaccard_join import drop_near_duplicates
from pulsegrid.llm.memory import BATCH_BYTES_SETTING, limit_arrow_batch_size
from pulsegrid.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS, pack_chunks
from pulsegrid.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.tokenization import tokenize_documents
from pulsegrid.llm.toxicity import TOXICITY_THRESHOLD, fit_from_labels
from pulsegrid.sources.provenance import record_or_verify_inputs, compute_fingerprint
from pulsegrid.sources.storage import exists, new_scratch_path, write_if_absent

_INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on confirmed toxic documents."""
    limit_arrow_batch_size(spark)
    model = fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(col("text")) < TOXICITY_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules learned from the labelled documents."""
    limit_arrow_batch_size(spark)
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model, col("text")) >= QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by 80% Jaccard similarity of five-word shingles."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    limit_arrow_batch_size(spark)
    return decontaminate(
        docs, to_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token `ids` and its position in a packed 2,048-token sequence."""
    limit_arrow_batch_size(spark)
    chunks = tokenize_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    # These chunks include their token IDs, so a pool of this size uses at most 32 MB.
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")), pieces_per_pool=4096
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the warehouse's documents, writing one Parquet table each to `output`.

    Rerunning with the same `output` resumes after the last completed stage, unless the input
    tables have changed.
    """
    output = output or new_scratch_path(spark, "corpus")
    tables = {name: read_table(spark, sf_dir, name) for name in _INPUTS}
    record_or_verify_inputs(
        spark, output, **{name: compute_fingerprint(df) for name, df in tables.items()}
    )
    docs = tables["documents"]
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        for name, stage in STAGES:
            if not exists(spark, f"{output}/{name}"):
                write_if_absent(stage(spark, docs, sf_dir), f"{output}/{name}")
            docs = spark.read.parquet(f"{output}/{name}")
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
    return docs
