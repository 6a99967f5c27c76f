"""Data profiling for incoming files and archived beats before training.

Each profile is a single scan with partial aggregation, so data skewed towards one file or class is
reduced to a few rows per task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    posexplode,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from pulsegrid.functions.numbers import is_finite, parse_number
from pulsegrid.shape import HEARTBEAT, SignalShape

_BAND_QUANTILES = (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))
# A KLL sketch of this size takes about 12 kB and has a 0.3% rank error, regardless of the input.
_QUANTILE_SKETCH_SIZE = 1000


def audit_files(parsed_df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Count valid training lines, rejections by reason and lines by class for each `file_name`."""
    reason = col("reason")
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("is_valid").alias("n_valid"),
        count_if(reason == "blank").alias("n_blank"),
        count_if(reason == "width").alias("n_wrong_width"),
        count_if(reason.isin("sample", "label")).alias("n_bad_value"),
        F.min(when(~col("is_valid"), col("line_no"))).alias("first_bad_line_no"),
        array(*(count_if(col("label") == k) for k in shape.classes)).alias(
            "class_counts"
        ),
    )


def profile_cast_results(df: DataFrame) -> DataFrame:
    """Compute null, numeric and invalid counts and the value range for each position in `cells`."""
    field, value = col("cell"), col("value")
    fields_df = (
        df.select(posexplode("cells").alias("column_no", "cell"))
        .withColumn("value", parse_number(field, "float"))
        .withColumn("number", when(is_finite(value), value))
    )
    return fields_df.groupBy("column_no").agg(
        count_if(field.isNull()).alias("n_null"),
        count("number").alias("n_number"),
        (count(field) - count("number")).alias("n_bad"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def compute_sample_statistics(beats_df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of usable beats per position."""
    value = col("value").cast("double")
    stddev = when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)
    return (
        _explode_samples(beats_df)
        .groupBy("sample_no")
        .agg(
            count("*").alias("n"),
            count_if(value != 0).alias("n_nonzero"),
            avg(value).alias("mean_value"),
            stddev.alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_class_profiles(beats_df: DataFrame) -> DataFrame:
    """Compute the count, share, rank and mean signal for each class of usable beats."""
    means = _explode_samples(beats_df).groupBy("label", "sample_no")
    means = means.agg(count("*").alias("n"), avg("value").alias("mean"))
    sorted_means = sort_array(collect_list(struct("sample_no", "mean")))
    classes_df = means.groupBy("label").agg(
        F.max("n").alias("n"), sorted_means["mean"].alias("means")
    )
    # Unpartitioned windows are safe here because there is only one row per class.
    return classes_df.select(
        "label",
        "n",
        (col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
        row_number().over(Window.orderBy(desc("n"), "label")).alias("class_rank"),
        col("means").alias("mean_features"),
    )


def compute_class_quantiles(
    beats_df: DataFrame, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Compute approximate 5%, 50% and 95% quantiles of usable beats per class and position."""
    # Grouping by class and position would make Spark sort every sample before aggregating. Grouping
    # by class alone, with one sketch per position, keeps all sketches in memory.
    features = col("features")
    sketches = (
        kll_sketch_agg_float(features[i], _QUANTILE_SKETCH_SIZE)
        for i in range(shape.width)
    )
    classes_df = beats_df.groupBy("label").agg(
        count("*").alias("n"), array(*sketches).alias("all")
    )
    positions_df = classes_df.select(
        "label", "n", posexplode("all").alias("sample_no", "sketch")
    )
    quantiles = (
        kll_sketch_get_quantile_float("sketch", lit(q)).alias(name)
        for name, q in _BAND_QUANTILES
    )
    return positions_df.select("label", "sample_no", "n", *quantiles)


def count_out_of_range(signals_df: DataFrame, beats_df: DataFrame) -> DataFrame:
    """Compute the value range of usable beats per position and count the signals outside it."""
    value = col("value")
    ranges_df = compute_sample_statistics(beats_df).select(
        "sample_no", "min_value", "max_value"
    )
    # Safe to broadcast: there is one row per position, regardless of the number of beats.
    joined_df = _explode_samples(signals_df).join(broadcast(ranges_df), "sample_no")
    return joined_df.groupBy(*ranges_df.columns).agg(
        count("*").alias("n"),
        count_if(value < col("min_value")).alias("n_below"),
        count_if(value > col("max_value")).alias("n_above"),
    )


def _explode_samples(signals_df: DataFrame) -> DataFrame:
    return signals_df.select("*", posexplode("features").alias("sample_no", "value"))
