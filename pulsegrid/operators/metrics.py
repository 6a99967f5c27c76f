"""Classification metrics computed for multiple models at once.

Predictions are scanned once, by `confusion_counts`. Its partial aggregation emits at most one row
per group and class pair, which keeps the shuffle small regardless of group size. Most other
functions here take that result as `counts_df`. `keys` are the grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from pulsegrid.functions.expressions import sum_if
from pulsegrid.functions.f1 import bootstrap_f1
from pulsegrid.functions.validity import is_not_missing
from pulsegrid.shape import HEARTBEAT, SignalShape

Keys = Sequence[str]

_COUNT_COLUMNS = ("n_labelled", "n_predicted", "n_correct")


def confusion_counts(predictions_df: DataFrame, keys: Keys) -> DataFrame:
    """Count rows as `n` per group, `label` and `prediction`, skipping null or NaN classes."""
    valid_df = predictions_df.filter(
        is_not_missing(col("label")) & is_not_missing(col("prediction"))
    )
    return valid_df.groupBy(*keys, "label", "prediction").agg(F.count("*").alias("n"))


def per_class_counts(counts_df: DataFrame, keys: Keys, totals: Keys = ()) -> DataFrame:
    """Count labelled, predicted and correctly predicted rows per group and `class_value`.

    Additional count columns listed in `totals` are summed by label.
    """
    label = col("label")
    prediction = col("prediction")
    n = col("n")
    zero = lit(0)
    field_names = ("class_value", *_COUNT_COLUMNS, *totals)

    def build_struct(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, field_names, strict=True)
            )
        )

    n_correct = when(label == prediction, n).otherwise(0)
    label_struct = build_struct(label, n, zero, n_correct, *map(col, totals))
    prediction_struct = build_struct(prediction, zero, n, zero, *[zero] * len(totals))
    exploded_df = counts_df.select(
        *keys, inline(array(label_struct, prediction_struct))
    )
    return sum_columns(exploded_df, [*keys, "class_value"], field_names[1:])


def per_class_metrics(counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Return `per_class_counts` with precision, recall and F1, using 0 for a zero denominator."""

    def correct_ratio(denominator_col: str) -> Column:
        return coalesce(try_divide("n_correct", denominator_col), lit(0.0))

    return per_class_counts(counts_df, keys).withColumns(
        {
            "class_precision": correct_ratio("n_predicted"),
            "class_recall": correct_ratio("n_labelled"),
            "class_f1": _class_f1(),
        }
    )


def overall_metrics(counts_df: DataFrame, keys: Keys, totals: Keys = ()) -> DataFrame:
    """Compute `n`, the sums of `totals`, `accuracy` and support-weighted `f1` per group."""
    n = F.sum("n_labelled")
    return (
        per_class_counts(_repartition_by_leading_key(counts_df, keys), keys, totals)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            *(F.sum(name).alias(name) for name in totals),
            (F.sum("n_correct") / n).alias("accuracy"),
            (F.sum(col("n_labelled") * _class_f1()) / n).alias("f1"),
        )
    )


def confusion_matrices(counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Return each group's `classes` and `confusion` matrix, ordered by descending label frequency.

    Rows are labels and columns are predictions. Predicted classes that never occur as a label in
    the group are omitted.
    """
    entries = collect_list(struct("prediction", "n")).alias("entries")
    labels_df = (
        _repartition_by_leading_key(counts_df, keys)
        .groupBy(*keys, "label")
        .agg((-F.sum("n")).alias("rank"), entries)
    )
    sorted_rows = sort_array(collect_list(struct("rank", "label", "entries")))
    grouped_df = labels_df.groupBy(*keys).agg(sorted_rows.alias("rows"))
    classes = col("rows.label")

    def build_matrix_row(row: Column) -> Column:
        counts = map_from_entries(row["entries"])
        return transform(classes, lambda k: coalesce(try_element_at(counts, k), lit(0)))

    confusion = transform("rows", build_matrix_row)
    return grouped_df.select(
        *keys, classes.alias("classes"), confusion.alias("confusion")
    )


def classification_report(counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Join `overall_metrics` with `confusion_matrices`, reusing a single shuffle."""
    return overall_metrics(counts_df, keys).join(
        confusion_matrices(counts_df, keys), list(keys)
    )


def wide_confusion(
    counts_df: DataFrame, keys: Keys, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Pivot predictions into count columns per group and label, ranked by frequency as `row_no`."""
    prediction = col("prediction")
    count_exprs = {f"as_{k}": sum_if(prediction == k, "n") for k in shape.classes}
    count_exprs["as_other"] = F.sum("n") - sum(count_exprs.values())
    pivoted_df = (
        _repartition_by_leading_key(counts_df, keys)
        .groupBy(*keys, "label")
        .agg(
            F.sum("n").alias("n"),
            *(count.alias(name) for name, count in count_exprs.items()),
        )
    )
    return pivoted_df.select(
        *keys, "label", _frequency_rank(keys).alias("row_no"), *count_exprs
    )


def dense_confusion(shape: SignalShape = HEARTBEAT) -> Column:
    """Aggregate confusion counts into a dense label-by-prediction matrix over `shape.classes`."""
    format_cell_sql = (
        "coalesce(sum(n) FILTER (WHERE label = {} AND prediction = {}), 0)".format
    )
    rows = (
        ", ".join(format_cell_sql(label, k) for k in shape.classes)
        for label in shape.classes
    )
    return expr(f"array({', '.join(f'array({row})' for row in rows)})")


def dense_confusion_counts(
    counts_df: DataFrame, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Zero-fill missing class pairs in the confusion counts of a single group."""
    pair_index = col("id")
    zeros_df = counts_df.sparkSession.range(
        0, shape.n_classes**2, numPartitions=1
    ).select(
        floor(pair_index / shape.n_classes).cast("double").alias("label"),
        (pair_index % shape.n_classes).cast("double").alias("prediction"),
        lit(0).cast("bigint").alias("n"),
    )
    return sum_columns(counts_df.unionByName(zeros_df), ["label", "prediction"], ["n"])


def class_frequencies(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute the count, share and rank of each non-missing `label` within its group."""
    labelled_df = df.filter(is_not_missing(col("label")))
    label_counts_df = labelled_df.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    share = col("n") / F.sum("n").over(Window.partitionBy(*keys))
    return label_counts_df.withColumns(
        {"share": share, "class_rank": _frequency_rank(keys)}
    )


def f1_with_std(counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute `n`, `f1` and its deterministic bootstrap standard deviation, `f1_std`, per group."""
    # Resampling is expensive relative to the input size. Set the partition count explicitly so
    # Spark does not coalesce the work into a few tasks.
    repartitioned_df = counts_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism, *keys
    )
    entries = collect_list(struct("label", "prediction", "n"))
    grouped_df = repartitioned_df.groupBy(*keys).agg(
        F.sum("n").alias("n"), entries.alias("cells")
    )
    estimate = bootstrap_f1(col("cells"), seed=struct(*keys)).alias("estimate")
    return grouped_df.select(*keys, "n", estimate).select(*keys, "n", "estimate.*")


def metrics_by_recording(predictions_df: DataFrame, beats_df: DataFrame) -> DataFrame:
    """Compute `overall_metrics` and `n_beats` (distinct predicted beats) per `record_id`."""
    counts_df = confusion_counts(predictions_df, ["beat_id"])
    recordings_df = beats_df.select("beat_id", "record_id").filter(
        col("record_id").isNotNull()
    )
    # Count each beat on its first row only to avoid a separate distinct aggregation after the join.
    is_first_row = (
        row_number().over(Window.partitionBy("beat_id").orderBy("label", "prediction"))
        == 1
    )
    joined_df = counts_df.withColumn("n_beats", is_first_row.cast("bigint")).join(
        recordings_df, "beat_id"
    )
    recording_counts_df = sum_columns(
        joined_df, ["record_id", "label", "prediction"], ["n", "n_beats"]
    )
    return overall_metrics(recording_counts_df, ["record_id"], totals=["n_beats"])


def confusion_counts_by_family(
    predictions_df: DataFrame, searches_df: DataFrame
) -> DataFrame:
    """Sum confusion counts over searches per `family`, adding `n_searches` and `share_of_label`."""
    label_total = F.sum("n").over(Window.partitionBy("family", "label"))
    return (
        confusion_counts(predictions_df, ["search_id"])
        .join(searches_df.select("search_id", "family"), "search_id")
        .groupBy("family", "label", "prediction")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_searches"))
        .withColumn("share_of_label", col("n") / label_total)
    )


def calibration_curve(scored_df: DataFrame, keys: Keys, n_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence per group and equal-width confidence bin.

    `scored_df` must contain `label`, `prediction` and per-class `probability`. A row's `confidence`
    is its highest probability. For a well-calibrated model, each bin's `accuracy` matches its mean
    confidence.
    """
    confidence = array_max("probability")
    bin_no = least(floor(confidence * n_bins), lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*keys, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        avg(confidence).alias("confidence"),
        _accuracy().alias("accuracy"),
    )


def log_loss(scored_df: DataFrame) -> DataFrame:
    """Compute `n`, `accuracy` and `loss`, the mean softmax cross-entropy."""
    # Derive the loss from the top class's probability, since the label's may underflow to zero.
    score_gap = array_max("scores") - get("scores", col("label").cast("int"))
    return scored_df.agg(
        F.count("*").alias("n"),
        avg(score_gap - log(array_max("probability"))).alias("loss"),
        _accuracy().alias("accuracy"),
    )


def sum_columns(df: DataFrame, keys: Keys, columns: Keys) -> DataFrame:
    """Sum the given columns per group, preserving their names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))


def _repartition_by_leading_key(counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by the first key so later aggregations, windows and joins reuse one shuffle."""
    return counts_df.repartition(keys[0])


def _accuracy() -> Column:
    return avg((col("prediction") == col("label")).cast("double"))


def _class_f1() -> Column:
    return 2 * col("n_correct") / (col("n_labelled") + col("n_predicted"))


def _frequency_rank(keys: Keys) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(desc("n"), "label"))
