"""Queries that run each corpus operator on full warehouse tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from pulsegrid.llm import content_archive, sharding, warc
from pulsegrid.llm.decontamination import to_completion_items, flag_contamination
from pulsegrid.llm.hamming_search import find_nearest_codes, binary_quantize
from pulsegrid.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from pulsegrid.llm.language_id import fit_language_model
from pulsegrid.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS, pack_chunks
from pulsegrid.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from pulsegrid.llm.style_tree import extract_main_text
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.tokenization import tokenize_documents
from pulsegrid.llm.toxicity import TOXICITY_THRESHOLD, fit_from_labels
from pulsegrid.sources.storage import new_scratch_path


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding by Hamming distance on sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", binary_quantize(col("embedding")).alias("code"))
    return find_nearest_codes(codes, codes.filter("vec_id % 20 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% `held_out` fold from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out, model.identify(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the 25% `held_out` fold from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_with_threshold(
        documents, held_out, quality_score(model, col("text")), QUALITY_THRESHOLD
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the 20% `held_out` fold from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels")
    model = fit_from_labels(documents.filter(~held_out), labels.filter(~held_out))
    return _predict_with_threshold(
        documents, held_out, model.score(col("text")), TOXICITY_THRESHOLD
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = tokenize_documents(documents, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, restore the archive as WARC files, and read them back.

    The content-addressed `archive` and the restored `files` are written under `output`.
    """
    output = output or new_scratch_path(spark, "pages")
    content_archive.write_page_archive(
        read_table(spark, data_dir, "pages"), f"{output}/archive"
    )
    warc.write_files(
        content_archive.restore(spark, f"{output}/archive"), f"{output}/files"
    )
    return warc.describe_pages(warc.read_files(spark, f"{output}/files"))


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign every document a position (`slot`) in one of 40 shards of nearly equal byte size.

    The slot map is saved to `output`. Assignment depends on byte size, not just ids, so
    `grown_shard` cannot be precomputed; `sharding.rebalance` determines it when a shard is added.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    slot_map = sharding.plan_shards(documents, n_shards=40)
    slot_map.save(spark, output or new_scratch_path(spark, "slot-maps"))
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded = sharding.with_shards(documents, slot_map).withColumn(
        "text_crc32", checksum
    )
    return sharding.with_positions(sharded.drop("text")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(n_words=4, threshold=0.85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with benchmark items, and report its worst leak."""
    items = to_completion_items(read_table(spark, data_dir, "benchmark"))
    return flag_contamination(read_table(spark, data_dir, "documents"), items)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )


def _predict_with_threshold(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
