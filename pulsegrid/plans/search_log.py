"""Reports on past training runs: parameter grids, progress and model selection.

The prediction logs are much larger than the search log, so they are aggregated before joining.
All tables here are unbounded, so none is broadcast without first checking its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if

from pulsegrid.families import PARAM_GRID_COLUMNS, HOLDOUT, KFOLD
from pulsegrid.operators import folds, grids, metrics, selection
from pulsegrid.operators.timing import with_elapsed_times
from pulsegrid.session import get_broadcast_threshold
from pulsegrid.sources.tables import read_table
from pulsegrid.training.settings_report import explain_searches

_BYTES_PER_ID = 16


def expand_param_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each search's parameter lists into indexed grid points."""
    points = grids.expand_grids(_read_searches(spark, data_dir))
    return points.select("search_id", "grid_idx", "family", *PARAM_GRID_COLUMNS)


def redundant_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid points equivalent to an earlier one and count the fits saved by skipping them."""
    points = grids.find_redundant_points(_read_searches(spark, data_dir))
    fits_saved = grids.fits_per_point().alias("fits_saved")
    return points.select("search_id", "grid_idx", "same_as", fits_saved)


def pending_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each search's unfinished fits so it can resume without repeating completed ones."""
    fits = grids.find_unfinished_fits(
        _read_searches(spark, data_dir), _read_validation_predictions(spark, data_dir)
    )
    is_stopped = col("ended_at").isNull().alias("stopped")
    return fits.select("search_id", "grid_idx", "fold", "run_id", "family", is_stopped)


def param_doc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the description, default and value of each search's tuner and classifier parameters."""
    return explain_searches(_read_searches(spark, data_dir))


def tuning_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elapsed time of each search and the total tuning time of its run."""
    return with_elapsed_times(_read_searches(spark, data_dir)).select(
        "search_id",
        "run_id",
        "family",
        "method",
        "elapsed_s",
        "run_total_s",
        "share_of_run",
    )


def fold_missing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes missing from the validation or training set of each cross-validation fold."""
    predictions = _read_validation_predictions(spark, data_dir)
    searches = (
        _read_searches(spark, data_dir)
        .filter(col("method") == KFOLD)
        .select("search_id")
    )
    # Counting distinct beats is expensive, so filter to k-fold searches first, unless the join
    # would shuffle the raw prediction log.
    if _BYTES_PER_ID * searches.count() <= get_broadcast_threshold(spark):
        return folds.find_missing_classes(
            predictions.join(broadcast(searches), "search_id")
        )
    return _filter_by_tuning_method(
        KFOLD, folds.find_missing_classes(predictions), data_dir
    )


def holdout_grid_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation F1 per grid point for each hold-out search and flag the best."""
    keys = ["search_id", "grid_idx"]
    confusion = _filter_by_tuning_method(
        HOLDOUT,
        metrics.confusion_counts(_read_validation_predictions(spark, data_dir), keys),
        data_dir,
    )
    return selection.mark_best_point(
        metrics.overall_metrics(confusion, keys).drop("accuracy"), "f1"
    )


def kfold_grid_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean F1 across folds per grid point for each k-fold search and flag the best."""
    confusion = _filter_by_tuning_method(
        KFOLD, _count_confusion_by_fit(spark, data_dir), data_dir
    )
    return selection.mark_best_point(selection.grid_point_scores(confusion), "mean_f1")


def best_params_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best parameter values and their validation F1."""
    points = selection.grid_point_scores(_count_confusion_by_fit(spark, data_dir))
    return (
        selection.mark_best_point(points, "mean_f1")
        .filter("chosen")
        .join(_read_searches(spark, data_dir), "search_id")
        .withColumns(
            {"validation_f1": col("mean_f1"), **grids.get_grid_params(col("grid_idx"))}
        )
        .select(
            "search_id",
            "family",
            "method",
            "grid_idx",
            "validation_f1",
            *PARAM_GRID_COLUMNS
        )
    )


def family_method_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tuning method (hold-out or five-fold) with the best test F1 per run and family."""
    best_searches = selection.best_searches(
        _get_tested_searches(spark, data_dir), ["run_id", "family"]
    )
    return best_searches.drop("n_families")


def champion_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's champion model across all families and methods by weighted test F1."""
    return selection.best_searches(
        _get_tested_searches(spark, data_dir), ["run_id"]
    ).drop("n_searches")


def validation_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation F1 with test F1 for each model family and tuning method."""
    points = selection.grid_point_scores(_count_confusion_by_fit(spark, data_dir))
    best_validation_scores = points.groupBy("search_id").agg(
        F.max("mean_f1").alias("validation_f1")
    )
    return (
        best_validation_scores.join(_get_tested_searches(spark, data_dir), "search_id")
        .groupBy("family", "method")
        .agg(
            count("*").alias("n_searches"),
            avg("validation_f1").alias("mean_validation_f1"),
            avg("f1").alias("mean_test_f1"),
            count_if(col("validation_f1") - col("f1") > selection.TIE).alias(
                "n_overrated"
            ),
        )
    )


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_searches")


def _read_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_predictions")


def _count_confusion_by_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_validation_predictions(spark, data_dir), grids.FIT_KEYS
    )


def _filter_by_tuning_method(method: str, df: DataFrame, data_dir: str) -> DataFrame:
    """Keep only rows from searches that use the given tuning method."""
    searches = _read_searches(df.sparkSession, data_dir).filter(col("method") == method)
    # Search ids are unique, so an inner join adds no duplicates. A semi join would be pushed down
    # below the aggregations, onto the raw prediction log.
    return df.join(searches.select("search_id"), "search_id")


def _get_tested_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches that have test predictions, with their weighted `f1`."""
    confusion = metrics.confusion_counts(
        read_table(spark, data_dir, "test_predictions"), ["search_id"]
    )
    test_metrics = metrics.overall_metrics(confusion, ["search_id"])
    searches = _read_searches(spark, data_dir).join(test_metrics, "search_id")
    return searches.select("search_id", "run_id", "family", "method", "f1")
