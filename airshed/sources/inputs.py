"""Readers for input tables in the landing zone."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.schema import INPUT_SCHEMAS
from airshed.session import create_small_df

FILE_SCHEMA = "input string, path string, modified_at timestamp, n_bytes bigint"

# Raw text tables and their primary key columns.
_TEXT_TABLES = {
    "weather_polls": ["response_id"],
    "pollution_polls": ["response_id"],
    "weather_archives": ["response_id"],
    "measurement_pages": ["response_id"],
    "history_lines": ["file_id", "line_no"],
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    return _repartition_if_small(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet"),
        name,
    )


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List an input table's files as rows of :data:`FILE_SCHEMA` without opening them."""
    files_df = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    metadata_df = files_df.select(lit(name), "path", "modificationTime", "length")
    return metadata_df.toDF("input", "path", "modified_at", "n_bytes")


def read_input_files(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Read the given files of an input table. Paths are treated as literals, not glob patterns."""
    if not paths:
        return create_small_df(spark, [], INPUT_SCHEMAS[name])
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    return _repartition_if_small(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(*escaped_paths), name
    )


def _repartition_if_small(df: DataFrame, name: str) -> DataFrame:
    """Repartition a raw text table if it has fewer partitions than cores. Otherwise return it unchanged.

    Spark sizes scan partitions by compressed bytes, which is a poor estimate of the cost of parsing text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if name in _TEXT_TABLES and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *_TEXT_TABLES[name])
    return df
