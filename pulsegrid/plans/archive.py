"""Queries that profile and split the archive of labelled beats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pulsegrid.operators import parsing, profiling, screening, splits
from pulsegrid.sources.provenance import write_or_verify_table
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import read_table


def usable_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived beats with 187 finite samples and a label from 0 to 4."""
    return screening.filter_usable(read_table(spark, data_dir, "beats"))


def beats_training_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beats by feature and label validation state to find data that would break training."""
    states_df = screening.with_validation_states(read_table(spark, data_dir, "beats"))
    return states_df.groupBy("features_state", "label_state").agg(
        count("*").alias("n_beats"), F.min("beat_id").alias("first_beat_id")
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-position statistics that the linear trainers use to standardise features."""
    return profiling.compute_sample_statistics(usable_beats(spark, data_dir))


def class_frequency_and_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the mean waveform of each class."""
    return profiling.compute_class_profiles(usable_beats(spark, data_dir))


def class_waveform_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's median waveform and 5% to 95% quantile band to show class overlap."""
    return profiling.compute_class_quantiles(usable_beats(spark, data_dir))


def live_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live samples outside the range of the training data, per position."""
    signals_df = parsing.get_valid_rows(
        parsing.parse_live_lines(read_table(spark, data_dir, "live_lines"))
    )
    return profiling.count_out_of_range(signals_df, usable_beats(spark, data_dir))


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 90/10 train/test split in one pass and return each beat's assignment."""
    beats_df = usable_beats(spark, data_dir).withColumn(
        "split", splits.assign_train_test_split()
    )
    output = output or new_scratch_path(spark, "holdout-split")
    written_df = write_or_verify_table(
        beats_df, f"{output}/beats", partition_by="split"
    )
    return written_df.select("beat_id", "label", "split")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of beats for testing and split the rest 80/20 for fitting and validation."""
    split = splits.assign_fit_validation_test_split().alias("split")
    return usable_beats(spark, data_dir).select("beat_id", "label", split)


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of beats for testing (null fold) and assign the rest to five folds."""
    fold = splits.assign_training_fold().alias("fold")
    return usable_beats(spark, data_dir).select("beat_id", "label", fold)
