"""Tests for the corpus queries and pipeline on the sample warehouse."""

import html
import math
import re
import zlib
from unittest.mock import Mock, patch

import pandas as pd
import pytest

import corpus_pipeline
from pulsegrid.llm import queries, queries_sql
from pulsegrid.llm.__main__ import main
from pulsegrid.llm.sharding import SlotMap
from pulsegrid.llm.tables import SCHEMAS, read_table
from pulsegrid.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.llm.made_up import table


@pytest.fixture(scope="module")
def tables(sample_warehouse) -> dict[str, pd.DataFrame]:
    return {
        name: pd.read_parquet(table_path(sample_warehouse, name)) for name in SCHEMAS
    }


def contains_benchmark_item(text: str, tables: dict[str, pd.DataFrame]) -> bool:
    return any(item in text for item in tables["benchmark"].text)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries_sql.HAMMING_NEIGHBORS_SQL),
        (queries.archived_pages, queries_sql.PAGE_DIGESTS_SQL),
        (queries.similar_documents, queries_sql.SHINGLE_COMPONENTS_SQL),
    ],
    ids=["neighbours", "digests", "components"],
)
def test_query_matches_reference_sql(spark, sample_warehouse, query, statement):
    assert_matches_sql(query(spark, sample_warehouse), statement, sample_warehouse)


def test_language_id_accuracy_on_held_out_documents(spark, sample_warehouse, tables):
    result_df = (
        queries.document_languages(spark, sample_warehouse)
        .toPandas()
        .merge(tables["documents"])
    )
    assert list(result_df.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_df.doc_id
    ]
    assert (result_df.lang == result_df.lang_pred)[result_df.held_out].mean() >= 0.99


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.document_quality, "quality", 0.98),
        (queries.document_toxicity, "toxic", 0.95),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_warehouse, tables, query, label, least
):
    result_df = query(spark, sample_warehouse).toPandas()
    assert (
        len(result_df) == len(tables["documents"])
        and result_df.score.between(0, 1).all()
    )
    held_out_df = result_df[result_df.held_out].merge(tables["labels"])
    assert (held_out_df.predicted == held_out_df[label]).mean() >= least


def test_packing_uses_minimum_number_of_sequences(spark, sample_warehouse):
    result_df = queries.packed_documents(spark, sample_warehouse).toPandas()
    assert result_df.sequence_id.nunique() == math.ceil(result_df.length.sum() / 2048)


def test_sharding_produces_forty_balanced_shards(spark, sample_warehouse, tables):
    result_df = (
        queries.sharded_documents(spark, sample_warehouse)
        .toPandas()
        .merge(tables["documents"])
    )
    shard_sizes = result_df.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() <= 1.01 * shard_sizes.min()
    )
    assert list(result_df.text_crc32) == [
        zlib.crc32(text.encode()) for text in result_df.text
    ]


def test_extracts_article_text_from_each_page(spark, sample_warehouse, tables):
    result_df = (
        queries.page_texts(spark, sample_warehouse).toPandas().merge(tables["pages"])
    )
    articles = result_df.html.str.extract("<article>(.*)</article>", re.DOTALL)[0]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert list(result_df.text) == expected and len(result_df) == len(tables["pages"])


def test_flags_documents_containing_benchmark_items(spark, sample_warehouse, tables):
    result_df = queries.benchmark_contamination(spark, sample_warehouse).toPandas()
    result_df = result_df.merge(tables["documents"])
    has_exact_match = result_df.text.map(
        lambda text: contains_benchmark_item(text, tables)
    )
    assert (
        result_df.contaminated[has_exact_match].all()
        and result_df.contaminated.sum() <= 1.1 * has_exact_match.sum()
    )


def test_pipeline_applies_every_stage(spark, sample_warehouse, tables, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample_warehouse, str(tmp_path)).toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for input_df, output_df in zip(
        [tables["documents"], *stage_outputs], stage_outputs
    ):
        assert list(output_df.columns) == list(input_df.columns)
        assert len(output_df.merge(input_df)) == len(output_df) < len(input_df)

    non_toxic_df, high_quality_df, deduplicated_df, decontaminated_df = stage_outputs
    labels_df = tables["labels"]
    assert labels_df.merge(non_toxic_df).toxic.mean() < labels_df.toxic.mean() / 5
    assert labels_df.merge(high_quality_df).quality.all()
    assert (
        labels_df.query("quality == 1 and toxic == 0")
        .doc_id.isin(high_quality_df.doc_id)
        .mean()
        > 0.99
    )
    assert deduplicated_df.text.is_unique and not any(
        contains_benchmark_item(text, tables) for text in decontaminated_df.text
    )
    assert set(packed_df.doc_id) == set(decontaminated_df.doc_id)


def test_resumed_pipeline_skips_completed_stages(spark, sample_warehouse, tmp_path):
    first_stage = Mock(side_effect=[spark.range(2)])
    second_stage = Mock(side_effect=[OSError, spark.range(0)])
    with patch.object(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    ):
        with pytest.raises(OSError):
            corpus_pipeline.run(spark, sample_warehouse, str(tmp_path))
        assert (
            corpus_pipeline.run(spark, sample_warehouse, str(tmp_path)).collect() == []
        )
    assert first_stage.call_count == 1 and second_stage.call_args.args[1].count() == 2


def test_cli_saves_result_and_artifacts(spark, sample_warehouse, tmp_path):
    main(["sharded_documents", sample_warehouse, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "result").shard.nunique() == 40
    assert SlotMap.load(spark, f"{tmp_path}/kept").n_shards == 40


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_warehouse, name, stage):
    rows = read_table(spark, sample_warehouse, "documents").take(120)
    edge_cases = [
        rows[0],
        (None, "made up"),
        (-1, None, "en", "a", 0),
        (-2, "", "", "", 0),
    ]
    docs_df = table(
        spark, [*rows, *edge_cases, (-3, "made up " * 100_000)], SCHEMAS["documents"]
    )
    result_df = stage(spark, docs_df, sample_warehouse)
    assert result_df.count() > 80 and (
        name == "packing" or result_df.columns == docs_df.columns
    )
    assert stage(spark, docs_df.limit(0), sample_warehouse).collect() == []
