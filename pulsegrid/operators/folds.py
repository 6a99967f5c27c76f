"""Check class coverage across cross-validation folds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    size,
    when,
)

from pulsegrid.functions.validity import is_not_missing


def find_missing_classes(validation_predictions: DataFrame) -> DataFrame:
    """Return one row per search, `fold` and `label` where the class is missing from a split.

    `missing_from` is 'validation' if the fold has no beats of the class, and 'training' if no other
    fold has any. `n_class_beats` counts the distinct beats of the class in the whole search.
    """
    labelled = validation_predictions.filter(is_not_missing(col("label")))
    class_stats = labelled.groupBy("search_id", "label").agg(
        count_distinct("beat_id").alias("n_class_beats"),
        collect_set("fold").alias("own_folds"),
    )
    # After aggregation, each search has only one row per class.
    all_folds = flatten(collect_set("own_folds").over(Window.partitionBy("search_id")))
    class_stats = class_stats.withColumn("all_folds", array_distinct(all_folds))
    is_absent = ~array_contains("own_folds", col("fold"))
    missing_from = when(is_absent, "validation").when(
        size("own_folds") == 1, "training"
    )
    return (
        class_stats.withColumn("fold", explode("all_folds"))
        .withColumn("missing_from", missing_from)
        .filter(col("missing_from").isNotNull())
        .select("search_id", "fold", "label", "missing_from", "n_class_beats")
    )
