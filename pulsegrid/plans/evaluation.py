"""Test set evaluation reports for the final models of past hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import metrics
from pulsegrid.sources.batch_table import BatchTable, keep_latest_by_key
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import read_table

_SEARCH_KEYS = ["search_id"]
_REPORT_SCHEMA = (
    "search_id bigint, run_id bigint, family string, method string, n bigint, accuracy double, "
    "f1 double, classes array<double>, confusion array<array<bigint>>"
)


def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each search's accuracy, weighted F1, class order and confusion matrix.

    Rerunning with the same `output` replaces the report rows of searches that have predictions in
    the input and leaves the others unchanged.
    """
    searches = read_table(spark, data_dir, "tuning_searches")
    search_metadata = searches.select("search_id", "run_id", "family", "method")
    report = metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), _SEARCH_KEYS
    )
    output = output or new_scratch_path(spark, "evaluation")
    with BatchTable(
        spark, f"{output}/report", _REPORT_SCHEMA, keep_latest_by_key(_SEARCH_KEYS)
    ) as table:
        table.add(report.join(search_metadata, "search_id", "left"))
    return table.read()


def class_frequency_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each test set's classes by descending frequency, as in its confusion matrix."""
    return metrics.class_frequencies(
        _read_test_predictions(spark, data_dir), _SEARCH_KEYS
    )


def per_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per search and class to expose missed rare classes."""
    return metrics.per_class_metrics(
        _compute_confusion_counts(spark, data_dir), _SEARCH_KEYS
    )


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each search's confusion matrix, with labels as rows and predictions as columns."""
    return metrics.wide_confusion(
        _compute_confusion_counts(spark, data_dir), _SEARCH_KEYS
    )


def f1_bootstrap_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of each search's test F1, to tell real differences from noise."""
    return metrics.f1_with_std(_compute_confusion_counts(spark, data_dir), _SEARCH_KEYS)


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test confusion counts by model family to show which classes each confuses."""
    searches = read_table(spark, data_dir, "tuning_searches")
    return metrics.confusion_counts_by_family(
        _read_test_predictions(spark, data_dir), searches
    )


def recording_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy and weighted F1 per recording to find where models perform poorly."""
    beats = read_table(spark, data_dir, "beats")
    return metrics.metrics_by_recording(_read_test_predictions(spark, data_dir), beats)


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_predictions")


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_test_predictions(spark, data_dir), _SEARCH_KEYS
    )
