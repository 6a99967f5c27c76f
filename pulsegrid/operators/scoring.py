"""Classify signals with saved models.

Models are shipped to tasks with the scoring function, at most one page of the model store at a
time. Signals are never joined, duplicated per model or shuffled.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    posexplode,
    transform,
    unix_micros,
)

from pulsegrid.functions.expressions import prevent_inlining
from pulsegrid.functions.inference import (
    classify,
    predict,
    predict_each,
    predict_routed,
)
from pulsegrid.operators.metrics import confusion_counts
from pulsegrid.sources.model_store import ModelStore, ReleaseCache, SavedModel
from pulsegrid.sources.storage import checkpoint
from pulsegrid.sources.tables import create_local_dataframe

ReleaseSource = ModelStore | ReleaseCache

_PREDICTION_SCHEMA = (
    "struct<scores: array<double>, probability: array<double>, prediction: double>"
)
_MODEL_CONFUSION_SCHEMA = (
    "model_id bigint, family string, label double, prediction double, n bigint"
)


def with_scores(signals_df: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add `model_id`, `scores`, `probability` and `prediction`; empty if `model` is None."""
    if model is None:
        result = lit(None).cast(_PREDICTION_SCHEMA)
    else:
        result = classify(col("features"), model.classifier)
    scored_df = _with_model_id(signals_df, model).withColumn("_classified", result)
    return scored_df.select("*", "_classified.*").drop("_classified")


def score_with_models(signals_df: DataFrame, models: list[SavedModel]) -> DataFrame:
    """Return the `with_scores` output for every model in a single scan of the signals."""
    if not models:
        return with_scores(signals_df, None)
    results = array(*(classify(col("features"), model.classifier) for model in models))
    scored_df = signals_df.select(
        "*", posexplode(results).alias("_place", "_classified")
    )
    model_id = _model_metadata_columns(models, col("_place"))["model_id"].alias(
        "model_id"
    )
    return scored_df.select(*signals_df.columns, model_id, "_classified.*")


def with_prediction(signals_df: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add `model_id` and `prediction`; empty if `model` is None."""
    if model is None:
        prediction = lit(None).cast("double")
    else:
        prediction = prevent_inlining(predict(col("features"), model.classifier))
    return _with_model_id(signals_df, model).withColumn("prediction", prediction)


def with_predictions(
    signals_df: DataFrame, models: dict[str, SavedModel | None]
) -> DataFrame:
    """Add one prediction column per entry in `models`, set to null if the model is None."""
    classifiers = {
        name: model.classifier for name, model in models.items() if model is not None
    }
    columns = dict.fromkeys(models, lit(None).cast("double"))
    if classifiers:
        predictions = predict_each(col("features"), list(classifiers.values()))
        columns.update(
            {name: predictions[index] for index, name in enumerate(classifiers)}
        )
    return signals_df.withColumns(columns)


def count_confusion_by_model(beats_df: DataFrame, store: ModelStore) -> DataFrame:
    """Compute confusion counts for every model in the store, scanning the beats once per page."""
    page_dfs = []
    for page in store.pages():
        predictions = predict_each(
            col("features"), [model.classifier for model in page]
        )
        predictions_df = beats_df.select(
            "label", posexplode(predictions).alias("place", "prediction")
        )
        counts_df = confusion_counts(predictions_df, ["place"]).withColumns(
            _model_metadata_columns(page, col("place"))
        )
        counts_df = counts_df.select("model_id", "family", "label", "prediction", "n")
        # A full page may not be the last, so checkpoint to free its models before loading more.
        page_dfs.append(
            checkpoint(counts_df) if len(page) == store.page_size else counts_df
        )
    if not page_dfs:
        return create_local_dataframe(
            beats_df.sparkSession, [], _MODEL_CONFUSION_SCHEMA
        )
    return reduce(DataFrame.unionByName, page_dfs)


def with_prediction_as_of(
    signals_df: DataFrame, store: ReleaseSource, timestamp_col: str
) -> DataFrame:
    """Classify each signal with the latest model released at or before its `timestamp_col` value.

    Replaces `features` with `model_id`, `family` and `prediction`, which are all null for signals
    that predate the first release.
    """
    page_dfs = _score_release_pages(signals_df, store, unix_micros(timestamp_col))
    return reduce(DataFrame.unionByName, page_dfs)


def _score_release_pages(
    signals_df: DataFrame, store: ReleaseSource, timestamp_us: Column
) -> Iterator[DataFrame]:
    """Yield scored signals per page of releases, newest first, until all signals are covered."""
    page = store.released_before(None)
    while len(page) == store.page_size:
        page_start_us = page[-1].saved_at_us
        earlier_df = signals_df.filter(timestamp_us < page_start_us)
        if earlier_df.isEmpty():
            break
        page_signals_df = signals_df.filter(
            timestamp_us.isNull() | (timestamp_us >= page_start_us)
        )
        yield checkpoint(_score_as_of(page_signals_df, page, timestamp_us))
        signals_df = earlier_df
        page = store.released_before(page_start_us)
    yield _score_as_of(signals_df, page, timestamp_us)


def _score_as_of(
    signals_df: DataFrame, page: list[SavedModel], timestamp_us: Column
) -> DataFrame:
    release_times_us = lit([model.saved_at_us for model in page]).cast("array<bigint>")
    is_released = transform(
        release_times_us, lambda release_us: release_us <= timestamp_us
    )
    indexed_df = signals_df.withColumn(
        "_place", (array_position(is_released, True) - 1).cast("int")
    )
    model_index = col("_place")
    prediction = lit(None).cast("double")
    if page:
        classifier_groups = [[model.classifier] for model in page]
        prediction = predict_routed(col("features"), model_index, classifier_groups)[0]
    scored_df = indexed_df.withColumns(
        {**_model_metadata_columns(page, model_index), "prediction": prediction}
    )
    return scored_df.drop("_place", "features")


def _model_metadata_columns(
    page: list[SavedModel], model_index: Column
) -> dict[str, Column]:
    """Look up `model_id` and `family` at `model_index` in the page; null if out of bounds."""
    ids = lit([model.model_id for model in page]).cast("array<bigint>")
    families = lit([model.classifier.family for model in page]).cast("array<string>")
    return {"model_id": get(ids, model_index), "family": get(families, model_index)}


def _with_model_id(signals_df: DataFrame, model: SavedModel | None) -> DataFrame:
    if model is None:
        return signals_df.filter(lit(False)).withColumn(
            "model_id", lit(None).cast("bigint")
        )
    return signals_df.withColumn("model_id", lit(model.model_id).cast("bigint"))
