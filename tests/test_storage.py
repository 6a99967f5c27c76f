"""Tests for atomic writes, the keyed batch table and the model store."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from pulsegrid.families import MODEL_FAMILIES
from pulsegrid.functions.inference import Classifier
from pulsegrid.operators import parsing, scoring
from pulsegrid.operators.metrics import sum_columns
from pulsegrid.plans import archive, deliveries, evaluation, live_sql, saved_models
from pulsegrid.sources import storage
from pulsegrid.sources.batch_table import BatchTable, keep_latest_by_key
from pulsegrid.sources.model_store import ARRAY_COLUMNS, ModelStore
from pulsegrid.sources.provenance import StaleOutputError
from pulsegrid.sources.tables import create_local_dataframe, read_table
from tests import made_up
from tests.compare import assert_matches_sql

COUNTS_SCHEMA = "key int, n bigint"


def counts(spark, counts_by_key: dict[int, int]):
    return create_local_dataframe(
        spark, [{"key": key, "n": n} for key, n in counts_by_key.items()], COUNTS_SCHEMA
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert storage.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_removes_staged_files(spark, tmp_path):
    with pytest.raises(InterruptedError), storage.staged(
        spark, f"{tmp_path}/table"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_first_writer_wins(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    with pytest.raises(FileExistsError), storage.staged(
        spark, table_path
    ) as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        assert storage.write_if_absent(spark.range(2), table_path)
    assert not storage.write_if_absent(spark.range(9), table_path)
    assert spark.read.parquet(table_path).count() == 2


@pytest.mark.parametrize(
    "merge, expected",
    [
        (lambda df: sum_columns(df, ["key"], ["n"]), {0: 72, 1: 81}),
        (keep_latest_by_key(["key"]), {0: 16, 1: 17}),
    ],
    ids=["sums", "newest"],
)
def test_batch_table_compacts_and_deletes_only_current_run_folders(
    spark, tmp_path, merge, expected
):
    for batch_ids in (range(2), range(2, 18)):
        with BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, merge) as table:
            for batch_id in batch_ids:
                assert table.add(counts(spark, {batch_id % 2: batch_id}))
            assert not table.add(counts(spark, {0: 1000}), batch_id=1)
    assert dict(table.read().collect()) == expected
    first_run_folders = [Path(folder).name for folder in table.covered_folders()]
    assert first_run_folders == ["batches-0-0-level-0", "batches-1-1-level-0"]
    assert len(storage.list_names(spark, str(tmp_path))) <= 5


@pytest.mark.parametrize("job", [archive.holdout_split, deliveries.csv_rejected_lines])
def test_reusing_output_dir_with_different_input_raises(
    spark, empty_warehouse, hostile_warehouse, tmp_path, job
):
    for _ in range(2):
        job(spark, empty_warehouse, str(tmp_path))
    with pytest.raises(StaleOutputError):
        job(spark, hostile_warehouse, str(tmp_path))


@pytest.mark.parametrize(
    "query", [saved_models.score_beats_svm, saved_models.csv_to_confusion]
)
def test_missing_model_store_raises(spark, tmp_path, query):
    for table_name in ("beats", "csv_lines"):
        made_up.write_table(tmp_path / f"{table_name}.parquet", table_name, [])
    with pytest.raises(FileNotFoundError, match="no model store"):
        query(spark, str(tmp_path))


def test_evaluation_report_upserts_by_search_id(spark, tmp_path):
    def run_report(name: str, predictions: dict[int, float]) -> list[tuple]:
        rows = [
            {"search_id": s, "label": 1.0, "prediction": p}
            for s, p in predictions.items()
        ]
        data_dir = made_up.write_warehouse(tmp_path / name, {"test_predictions": rows})
        report_df = evaluation.evaluation_report(spark, data_dir, f"{tmp_path}/output")
        return sorted(report_df.select("search_id", "accuracy").collect())

    assert run_report("first", {1: 0.0, 2: 0.0}) == [(1, 0.0), (2, 0.0)]
    assert run_report("second", {2: 1.0, 3: 1.0}) == [(1, 0.0), (2, 1.0), (3, 1.0)]


def test_published_models_round_trip_exactly(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    assert not store.has_model()
    for model_id, family in enumerate(MODEL_FAMILIES, start=1):
        row = made_up.make_model_row(model_id, family, made_up.START_TIME)
        model = Classifier(family, *(np.array(row[name]) for name in ARRAY_COLUMNS))
        assert store.publish(model, {"max_iter": 10 * model_id}) == model_id
        loaded = store.newest().classifier
        assert all(
            np.array_equal(getattr(loaded, name), row[name]) for name in ARRAY_COLUMNS
        )
    assert store.newest("svm").model_id == 2
    assert dict(store.table().select("family", "max_iter").collect())["network"] == 30
    with pytest.raises(LookupError):
        store.get(4)


def test_staged_model_is_not_served_until_committed(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    with storage.staged(spark, f"{store.path}/model-1") as staging_dir:
        rows = [made_up.make_model_row(1, "svm", made_up.START_TIME)]
        made_up.write_table(
            f"{staging_dir.removeprefix('file:')}/part.parquet", "saved_models", rows
        )
        assert store.newest() is None
    assert store.newest().model_id == 1


def test_model_store_pagination_does_not_change_results(spark, tmp_path):
    # Tied release times span the page boundaries.
    release_times = [
        made_up.START_TIME + timedelta(seconds=offset)
        for offset in (1, 3, 3, 3, 2, 6, 6)
    ]
    models = [
        made_up.make_model_row(i, MODEL_FAMILIES[i % 3], ts)
        for i, ts in enumerate(release_times)
    ]
    tables = made_up.make_edge_case_tables() | {"saved_models": models}
    data_dir = made_up.write_warehouse(tmp_path, tables)
    default_store = ModelStore.in_warehouse(spark, data_dir)
    paged_store = ModelStore(spark, default_store.path, page_size=3)

    beats_df = archive.usable_beats(spark, data_dir)
    confusion_counts = [
        set(scoring.count_confusion_by_model(beats_df, store).collect())
        for store in (paged_store, default_store)
    ]
    assert confusion_counts[0] == confusion_counts[1]

    lines_df = parsing.get_valid_rows(
        parsing.parse_live_lines(read_table(spark, data_dir, "live_lines"))
    )
    scored_df = scoring.with_prediction_as_of(lines_df, paged_store, "received_at")
    result_df = scored_df.select("line_id", "model_id", "family", "prediction")
    assert_matches_sql(result_df, live_sql.PREDICTIONS_BY_RELEASE, data_dir)


def test_change_suffix_renames_only_matching_visible_files(spark, tmp_path):
    for name in ("a.txt", "b.txt.txt", "c.csv", "_hidden.txt"):
        (tmp_path / name).write_text(name)
    storage.change_suffix(spark, str(tmp_path), ".txt", ".log")
    assert {path.read_text(): path.name for path in tmp_path.iterdir()} == {
        "a.txt": "a.log",
        "b.txt.txt": "b.txt.log",
        "c.csv": "c.csv",
        "_hidden.txt": "_hidden.txt",
    }


@pytest.mark.parametrize(
    "values", [[], [[0.1, None], [0.1, None], [], None]], ids=["none", "odd"]
)
def test_spooling_preserves_rows_and_cleans_up_on_error(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "features array<float>")
    shared_dir = storage.get_shared_folder(spark)
    names_before = storage.list_names(spark, shared_dir)
    with pytest.raises(ConnectionError), storage.spooled(df) as spooled_df:
        assert sorted(spooled_df.collect(), key=repr) == sorted(df.collect(), key=repr)
        raise ConnectionError("made up for the test")
    assert storage.list_names(spark, shared_dir) == names_before
