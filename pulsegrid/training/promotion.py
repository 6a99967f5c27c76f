"""Retraining the served model's family, and promoting the new model only if it scores higher."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from pulsegrid.families import HOLDOUT
from pulsegrid.functions.inference import Classifier, predict_each
from pulsegrid.operators.metrics import confusion_counts, overall_metrics
from pulsegrid.operators.selection import TIE
from pulsegrid.sources.model_store import (
    ARRAY_COLUMNS,
    ModelStore,
    SavedModel,
    serialize_classifier,
)
from pulsegrid.sources.provenance import record_or_verify_inputs, compute_fingerprint
from pulsegrid.sources.storage import exists, write_if_absent
from pulsegrid.sources.tables import MODEL_ARRAYS_SCHEMA, create_local_dataframe
from pulsegrid.training.search import POINT_SCHEMA, Search, tune
from pulsegrid.training.settings import DEFAULT_SETTINGS, TrainingSettings
from pulsegrid.training.trainer import Trainer

_COMPARISON_SCHEMA = (
    "role string, model_id bigint, family string, n_valid bigint, n_usable bigint, "
    f"{MODEL_ARRAYS_SCHEMA}, f1 double, serving boolean, method string, {POINT_SCHEMA}"
)


def run_champion_challenger(
    incumbent: SavedModel | None,
    delivery_df: DataFrame,
    archive_df: DataFrame,
    folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune a challenger on `delivery_df`, and compare it with the incumbent on `archive_df`.

    Writes a two-row table to `<folder>/comparison`, then publishes the model marked `serving` to
    `<folder>/models`. The incumbent wins ties. If there is no incumbent or either input is empty,
    the result is empty and nothing is written. A rerun completes only the unfinished steps.
    """
    spark = archive_df.sparkSession
    path = f"{folder}/comparison"
    fingerprints = {
        "delivery": compute_fingerprint(delivery_df),
        "archive": compute_fingerprint(archive_df),
    }
    if incumbent is None or not all(
        fingerprint.n_rows for fingerprint in fingerprints.values()
    ):
        return create_local_dataframe(spark, [], _COMPARISON_SCHEMA)
    incumbent_version = incumbent.model_id, incumbent.saved_at_us
    record_or_verify_inputs(
        spark, folder, **fingerprints, incumbent=incumbent_version, **settings.decisive
    )
    if not exists(spark, path):
        rows = _compare_models(
            incumbent, Trainer(delivery_df, settings, f"{folder}/fits"), archive_df
        )
        write_if_absent(create_local_dataframe(spark, rows, _COMPARISON_SCHEMA), path)

    comparison_df = spark.read.schema(_COMPARISON_SCHEMA).parquet(path)
    store = ModelStore(spark, f"{folder}/models")
    if not store.has_model():
        winner = comparison_df.filter("serving").first()
        model = Classifier(
            winner.family, *(np.array(winner[name]) for name in ARRAY_COLUMNS)
        )
        store.publish(model, winner.asDict(), winner.model_id)
    return comparison_df


def _compare_models(
    incumbent: SavedModel, trainer: Trainer, archive_df: DataFrame
) -> list[dict]:
    validation, challenger = tune(
        trainer, Search.usual(incumbent.classifier.family, HOLDOUT)
    )
    models = incumbent.classifier, challenger
    predictions = posexplode(predict_each(col("features"), models)).alias(
        "place", "prediction"
    )
    confusion_df = confusion_counts(archive_df.select("label", predictions), ["place"])
    metrics = sorted(overall_metrics(confusion_df, ["place"]).collect())
    winner_index = int(metrics[1].f1 > metrics[0].f1 + TIE)
    tuning_metadata = {}, {"method": HOLDOUT, **validation.best_point._asdict()}
    return [
        {
            "role": role,
            "model_id": incumbent.model_id + model_index,
            "family": challenger.family,
            "n_valid": trainer.data.n_beats,
            "n_usable": metrics[model_index].n,
            "f1": metrics[model_index].f1,
            "serving": model_index == winner_index,
            **serialize_classifier(models[model_index]),
            **tuning_metadata[model_index],
        }
        for model_index, role in enumerate(("incumbent", "challenger"))
    ]
