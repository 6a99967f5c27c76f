"""Batch scoring of the beat archive and new CSV files with saved models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
)

from pulsegrid.families import LOGISTIC, NETWORK, SVM
from pulsegrid.functions.expressions import sum_if
from pulsegrid.operators import metrics, parsing, scoring, screening, splits
from pulsegrid.operators.selection import family_precedence
from pulsegrid.plans.archive import usable_beats
from pulsegrid.sources.model_store import ModelStore
from pulsegrid.sources.tables import read_table

ACCURACY_SAMPLE_FRACTION = 0.1


def score_beats_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for every scorable beat with the latest logistic model."""
    return _score_archive(spark, data_dir, LOGISTIC).drop("scores")


def score_beats_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class margins for every scorable beat with the latest one-vs-rest SVM."""
    scored = _score_archive(spark, data_dir, SVM)
    return scored.drop("probability").withColumnRenamed("scores", "margins")


def score_beats_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for every scorable beat with the latest network."""
    return _score_archive(spark, data_dir, NETWORK).drop("scores")


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by weighted F1 on the usable beats to decide which to serve."""
    store = ModelStore.in_warehouse(spark, data_dir)
    confusion = scoring.count_confusion_by_model(usable_beats(spark, data_dir), store)
    # An unpartitioned window is safe here because there is only one row per model.
    rank_window = Window.orderBy(
        F.round("f1", 9).desc(), family_precedence().desc(), desc("model_id")
    )
    model_metrics = metrics.overall_metrics(confusion, ["model_id", "family"])
    return model_metrics.withColumn("place", row_number().over(rank_window))


def sampled_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every saved model's accuracy cheaply on the same 10% random sample of beats."""
    store = ModelStore.in_warehouse(spark, data_dir)
    beats = usable_beats(spark, data_dir)
    sample = beats.filter(splits.is_sampled(ACCURACY_SAMPLE_FRACTION, "accuracy"))
    sample_counts = (
        scoring.count_confusion_by_model(sample, store)
        .groupBy("model_id")
        .agg(
            F.sum("n").alias("n_sample"),
            sum_if(col("label") == col("prediction"), "n").alias("n_right"),
        )
    )
    return (
        store.table()
        .select("model_id", beats.agg(count("*")).scalar().alias("n_usable"))
        .join(sample_counts, "model_id", "left")
        .fillna(0, ["n_sample", "n_right"])
        .withColumn("accuracy", try_divide("n_right", "n_sample"))
    )


def saved_model_changeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest and previous models' predictions and count how often each is correct."""
    new_model, old_model, *_ = (
        *ModelStore.in_warehouse(spark, data_dir).latest(2),
        None,
        None,
    )
    beats = screening.filter_scorable(read_table(spark, data_dir, "beats")).filter(
        lit(old_model is not None)
    )
    label = col("label")
    return (
        scoring.with_predictions(
            beats, {"old_prediction": old_model, "new_prediction": new_model}
        )
        .groupBy("old_prediction", "new_prediction")
        .agg(
            count("*").alias("n"),
            count_if(label == col("old_prediction")).alias("n_old_right"),
            count_if(label == col("new_prediction")).alias("n_new_right"),
        )
    )


def saved_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration curves for the latest logistic and network models."""
    store = ModelStore.in_warehouse(spark, data_dir)
    models = [
        model for family in (LOGISTIC, NETWORK) if (model := store.newest(family))
    ]
    scored = scoring.score_with_models(usable_beats(spark, data_dir), models)
    return metrics.calibration_curve(scored, ["model_id"])


def csv_to_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion matrix on labelled CSV lines, including zero counts."""
    parsed = parsing.parse_training_lines(read_table(spark, data_dir, "csv_lines"))
    model = ModelStore.in_warehouse(spark, data_dir).newest()
    predictions = scoring.with_prediction(parsing.get_valid_rows(parsed), model)
    return metrics.dense_confusion_counts(metrics.confusion_counts(predictions, []))


def _score_archive(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    beats = screening.filter_scorable(read_table(spark, data_dir, "beats"))
    scored = scoring.with_scores(
        beats, ModelStore.in_warehouse(spark, data_dir).newest(family)
    )
    return scored.select("beat_id", "model_id", "scores", "probability", "prediction")
