"""The warehouse tables: one Parquet file or folder per table, named `<table>.parquet`.

Schemas are declared explicitly to avoid schema inference jobs and prevent schema drift in streams.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.shape import HEARTBEAT
from pulsegrid.sources.arrivals import BULK, Arrivals

# The positional columns of a labelled file: one per sample, followed by the class label.
CELL_COLUMNS = [f"c{position}" for position in range(HEARTBEAT.width + 1)]

MODEL_ARRAYS_SCHEMA = (
    "weights array<array<double>>, bias array<double>, "
    "hidden_weights array<array<double>>, hidden_bias array<double>"
)

SCHEMAS = {
    "csv_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "csv_cells": f"row_id bigint, file_name string, {' string, '.join(CELL_COLUMNS)} string",
    "beats": "beat_id bigint, record_id bigint, features array<float>, label double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "live_lines": (
        "line_id bigint, monitor_id bigint, sent_at timestamp, received_at timestamp, line string"
    ),
    "saved_models": f"model_id bigint, family string, saved_at timestamp, {MODEL_ARRAYS_SCHEMA}",
    "tuning_searches": (
        "search_id bigint, run_id bigint, family string, method string, "
        "reg_params array<double>, elastic_nets array<double>, step_sizes array<double>, "
        "max_iters array<int>, started_at timestamp, ended_at timestamp"
    ),
    "validation_predictions": (
        "search_id bigint, grid_idx int, fold int, beat_id bigint, label double, prediction double"
    ),
    "test_predictions": "search_id bigint, beat_id bigint, label double, prediction double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the warehouse folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, stream_config: Arrivals = BULK
) -> DataFrame:
    """Read a table as a stream, including both existing files and files added later."""
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return (
        stream_config.reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
