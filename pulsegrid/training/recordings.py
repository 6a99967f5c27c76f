"""Group k-fold cross-validation that holds out whole recordings.

Beats from the same patient are correlated, so random folds overestimate performance. Holding out
recordings measures how well a model generalises to unseen patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, get, lit, posexplode

from pulsegrid.families import MODEL_FAMILIES
from pulsegrid.functions.expressions import sum_if
from pulsegrid.functions.inference import predict_routed
from pulsegrid.operators.metrics import (
    confusion_counts,
    dense_confusion,
    overall_metrics,
    sum_columns,
)
from pulsegrid.operators.splits import build_group_fold_assigner
from pulsegrid.sources.storage import checkpoint
from pulsegrid.sources.tables import create_local_dataframe
from pulsegrid.training.settings import DEFAULT_SETTINGS, TrainingSettings
from pulsegrid.training.trainer import FitRequest, Trainer

_SCHEMA = (
    "family string, record_id bigint, fold int, n bigint, confusion array<array<bigint>>, "
    "accuracy double, family_f1 double"
)


def validate_by_recording(
    beats_df: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each family's metrics per `record_id` of the usable beats, with its overall F1.

    Models are unpenalised and use the default iteration limit. Beats with a null `record_id` are
    dropped, and the result is empty if there are fewer than two recordings.
    """
    beats_df = beats_df.filter(col("record_id").isNotNull())
    recordings_df = checkpoint(beats_df.select("record_id").distinct())
    if recordings_df.count() < 2:
        return create_local_dataframe(beats_df.sparkSession, [], _SCHEMA)
    fold = build_group_fold_assigner(recordings_df, settings.n_folds, settings.seed)
    fold_ids = sorted(row[0] for row in recordings_df.select(fold).distinct().collect())
    requests = [
        FitRequest(family, held_out=fold_id)
        for fold_id in fold_ids
        for family in MODEL_FAMILIES
    ]
    fits = iter(Trainer(beats_df, settings, fold=fold).fit_all(requests))
    models_by_fold = [[next(fits).model for _ in MODEL_FAMILIES] for _ in fold_ids]

    fold_index = array_position(lit(fold_ids), fold) - 1
    predictions = posexplode(
        predict_routed(col("features"), fold_index, models_by_fold)
    )
    predictions_df = beats_df.select(
        "record_id", "label", predictions.alias("place", "prediction")
    )
    family = get(lit(list(MODEL_FAMILIES)), "place")
    confusion_df = checkpoint(
        confusion_counts(predictions_df, ["place", "record_id"]).withColumn(
            "family", family
        )
    )
    pooled_df = sum_columns(confusion_df, ["family", "label", "prediction"], ["n"])
    family_metrics_df = overall_metrics(pooled_df, ["family"])
    record_metrics_df = confusion_df.groupBy(
        "family", "record_id", fold.alias("fold")
    ).agg(
        F.sum("n").alias("n"),
        dense_confusion(settings.shape).alias("confusion"),
        (sum_if(col("label") == col("prediction"), "n") / F.sum("n")).alias("accuracy"),
    )
    # Broadcast the overall metrics, which have only one row per family.
    return record_metrics_df.join(
        broadcast(family_metrics_df.selectExpr("family", "f1 AS family_f1")), "family"
    )
