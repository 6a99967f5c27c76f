"""Model training on the beat archive with fixed hyperparameters."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsegrid.families import DEFAULT_MAX_ITER, LOGISTIC, NETWORK, SVM, GridPoint
from pulsegrid.operators import splits
from pulsegrid.operators.metrics import log_loss
from pulsegrid.operators.scoring import with_scores
from pulsegrid.plans.archive import usable_beats
from pulsegrid.sources.model_store import ModelStore, serialize_classifier
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import (
    MODEL_ARRAYS_SCHEMA,
    create_local_dataframe,
    read_table,
)
from pulsegrid.training.any_shape import fit_and_predict_all_families
from pulsegrid.training.trainer import FitRequest, Trainer

LASSO_STRENGTHS = (1.0, 0.1, 0.01)

_UNREGULARISED = GridPoint(reg_param=0.0, max_iter=DEFAULT_MAX_ITER)
_CONVERGENCE_MAX_ITER = 5000
_RIDGE = GridPoint(reg_param=1.0, elastic_net=0.0, max_iter=_CONVERGENCE_MAX_ITER)
_CLASS_WEIGHTS_SCHEMA = (
    "reg_param double, label double, n bigint, bias double, weights array<double>, "
    "n_nonzero int, objective double"
)
_NETWORK_EXPORT_SCHEMA = (
    f"n bigint, {MODEL_ARRAYS_SCHEMA}, loss double, accuracy double"
)


def get_output_store(spark: SparkSession, output: str | None) -> ModelStore:
    """Return the model store in a job's output folder."""
    return ModelStore(spark, f"{output or new_scratch_path(spark, 'training')}/models")


def logistic_fit_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save logistic regression on 90% of the beats; return class probabilities for all."""
    return _fit_and_score(spark, data_dir, LOGISTIC, output).drop("scores")


def svm_fit_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a one-vs-rest SVM on 90% of the beats; return class margins for all."""
    scored = _fit_and_score(spark, data_dir, SVM, output)
    return scored.drop("probability").withColumnRenamed("scores", "margins")


def network_fit_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the network on 90% of the beats; return class probabilities for all."""
    return _fit_and_score(spark, data_dir, NETWORK, output).drop("scores")


def logistic_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence with an L2 penalty of 1 and return its weights."""
    return _fit_class_weights(spark, data_dir, LOGISTIC, [_RIDGE]).drop(
        "reg_param", "n_nonzero"
    )


def svm_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM to convergence with an L2 penalty of 1 and return each class's hyperplane."""
    return _fit_class_weights(spark, data_dir, SVM, [_RIDGE]).drop(
        "reg_param", "n_nonzero"
    )


def logistic_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression weights for decreasing L1 penalties to show feature importance."""
    points = [
        GridPoint(strength, 1.0, None, _CONVERGENCE_MAX_ITER)
        for strength in LASSO_STRENGTHS
    ]
    return _fit_class_weights(spark, data_dir, LOGISTIC, points).drop("n")


def network_fit_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the network on all beats; return its weights, log loss and accuracy."""
    trainer = Trainer(usable_beats(spark, data_dir))
    store = get_output_store(spark, output)
    rows = []
    if trainer.data.n_beats:
        model = trainer.fit(NETWORK, _UNREGULARISED).model
        saved_model = store.get(store.publish(model, _UNREGULARISED._asdict()))
        rows = [
            log_loss(with_scores(trainer.data.beats, saved_model)).first().asDict()
            | serialize_classifier(model)
        ]
    return create_local_dataframe(spark, rows, _NETWORK_EXPORT_SCHEMA).select(
        "n", "hidden_weights", "hidden_bias", "weights", "bias", "loss", "accuracy"
    )


def fit_other_signal_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three model families on the embeddings, inferring the feature count and classes."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("beat_id"),
        col("embedding").alias("features"),
        col("label").cast("double"),
    )
    return fit_and_predict_all_families(embeddings).withColumnRenamed(
        "beat_id", "vec_id"
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, family: str, output: str | None
) -> DataFrame:
    beats = usable_beats(spark, data_dir).withColumn(
        "split", splits.assign_train_test_split()
    )
    store = get_output_store(spark, output)
    model = Trainer(beats.filter(~splits.is_test())).fit(family, _UNREGULARISED).model
    scored = with_scores(
        beats, store.get(store.publish(model, _UNREGULARISED._asdict()))
    )
    return scored.select(
        "beat_id", "split", "label", "scores", "probability", "prediction"
    )


def _fit_class_weights(
    spark: SparkSession, data_dir: str, family: str, points: list[GridPoint]
) -> DataFrame:
    """Return fitted weights per grid point and observed class; empty if under two classes occur."""
    trainer = Trainer(usable_beats(spark, data_dir))
    fits = trainer.fit_all([FitRequest(family, point) for point in points])
    class_counts = trainer.data.class_counts()
    rows = [
        {
            "reg_param": point.reg_param,
            "label": float(label),
            "n": class_counts[label],
            "bias": model.bias[label],
            "weights": model.weights[label].tolist(),
            "n_nonzero": np.count_nonzero(model.weights[label]),
            "objective": objective,
        }
        for point, (model, objectives) in zip(points, fits)
        for label, objective in objectives.items()
    ]
    return create_local_dataframe(spark, rows, _CLASS_WEIGHTS_SCHEMA)
