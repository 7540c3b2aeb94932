"""Read landed files as streams and run queries with an available-now or processing-time trigger."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.schema import INPUT_SCHEMAS
from airshed.sources.folders import create_scratch_folder
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the folder ``<data_dir>/<name>.parquet`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def replay(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an entire input table, unchanged, as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into smaller files.
    """
    df = read_input(spark, data_dir, name)
    if len(df.inputFiles()) < num_batches:
        data_dir = create_scratch_folder(spark, "replay").path
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{data_dir}/{name}.parquet"
        )
        df = read_input(spark, data_dir, name)
    return read_stream(
        spark, data_dir, name, math.ceil(len(df.inputFiles()) / num_batches)
    )


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval`` or, if unset, stops after the available input.

    Progress is checkpointed under ``name`` in the workspace. An interrupted micro-batch is redelivered after
    a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", workspace.stream_checkpoint(name)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
