"""Validation and ingestion of labelled CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import parsing, profiling
from pulsegrid.shape import HEARTBEAT, SignalShape
from pulsegrid.sources.provenance import write_or_verify_table
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import CELL_COLUMNS, read_table, stream_table
from pulsegrid.sources.text_folder import read_lines
from pulsegrid.streaming.loading import CsvLoader


def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank line into 188 string fields and report its original field count."""
    lines = read_table(spark, data_dir, "csv_lines")
    return parsing.split_fields(lines).select("line_id", "n_cells", "cells")


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training lines with the details needed to fix them."""
    parsed = parsing.parse_training_lines(read_table(spark, data_dir, "csv_lines"))
    output = output or new_scratch_path(spark, "rejected-lines")
    return write_or_verify_table(
        parsing.get_invalid_rows(parsed), f"{output}/quarantine"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid line count, rejection reasons and class distribution of each file."""
    parsed = parsing.parse_training_lines(read_table(spark, data_dir, "csv_lines"))
    return profiling.audit_files(parsed)


def cast_failures_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and numeric values per CSV column and report the numeric range."""
    return profiling.profile_cast_results(_read_csv_cells(spark, data_dir))


def assemble_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fully numeric row of the wide table to a feature vector and a label."""
    return parsing.assemble_features(_read_csv_cells(spark, data_dir)).select(
        "row_id", "features", "label"
    )


def scan_csv_folder(
    spark: SparkSession, csv_folder: str, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Parse and validate every line in a folder as a dry run, without writing anything.

    Valid lines have `features` and a `label`; invalid lines have a rejection `reason`.
    """
    return parsing.parse_training_lines(read_lines(spark, csv_folder), shape)


def stream_csv_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly arrived lines to the training table and return its totals per class."""
    loader = CsvLoader(spark, output or new_scratch_path(spark, "csv-arrivals"))
    loader.load(stream_table(spark, data_dir, "csv_lines"))
    return loader.class_totals()


def _read_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.columns_to_array(
        read_table(spark, data_dir, "csv_cells"), CELL_COLUMNS
    )
