"""Training on labelled vectors whose length and classes are inferred from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, get, lit, posexplode, size

from pulsegrid.families import MODEL_FAMILIES
from pulsegrid.functions.inference import predict_each
from pulsegrid.functions.validity import is_not_missing, is_valid_signal
from pulsegrid.shape import SignalShape
from pulsegrid.sources.tables import create_local_dataframe
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.trainer import FitRequest, Trainer

_SCHEMA = "family string, beat_id bigint, width int, n_classes int, label double, prediction double"


def get_most_common_width(df: DataFrame) -> int:
    """Return the most common non-zero `features` length (smallest on ties), or 0 if none exists."""
    width_counts_df = (
        df.groupBy(size("features").alias("width")).count().filter("width > 0")
    )
    top_row = width_counts_df.orderBy(desc("count"), "width").first()
    return top_row["width"] if top_row else 0


def get_distinct_labels(df: DataFrame, max_classes: int | None = None) -> list[float]:
    """Return the sorted distinct labels. Raise if there are more than `max_classes`, when given."""
    labels_df = df.select("label").distinct()
    if max_classes is not None and labels_df.count() > max_classes:
        raise ValueError(
            f"The label column has more than {max_classes} distinct values."
        )
    return sorted(row["label"] for row in labels_df.collect())


def fit_and_predict_all_families(
    df: DataFrame, max_classes: int | None = None
) -> DataFrame:
    """Fit each family to the labelled vectors of the most common width, and predict on them.

    Labels may be any numbers. The result has one row per family and vector, and is empty with fewer
    than two classes. `max_classes` guards against a label column that holds IDs or measurements.
    """
    width = get_most_common_width(df)
    label = col("label")
    train_df = df.filter(
        is_not_missing(label) & is_valid_signal(col("features"), width)
    )
    labels = get_distinct_labels(train_df, max_classes)
    if len(labels) < 2:
        return create_local_dataframe(df.sparkSession, [], _SCHEMA)

    indexed_df = train_df.withColumn("label", array_position(lit(labels), label) - 1.0)
    trainer = Trainer(
        indexed_df, TrainingSettings(shape=SignalShape(width, len(labels)))
    )
    models = [
        fit.model
        for fit in trainer.fit_all([FitRequest(family) for family in MODEL_FAMILIES])
    ]
    predictions = posexplode(predict_each(col("features"), models)).alias(
        "place", "class_no"
    )
    return train_df.select("beat_id", "label", predictions).select(
        get(lit(list(MODEL_FAMILIES)), "place").alias("family"),
        "beat_id",
        lit(width).alias("width"),
        lit(len(labels)).alias("n_classes"),
        "label",
        get(lit(labels), col("class_no").cast("int")).alias("prediction"),
    )
