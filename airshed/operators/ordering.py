"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from airshed.session import materialize, create_small_df


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row number ordered by ``order_by``, which must uniquely identify a row.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    The partitions are materialized first because their boundaries would change on recomputation. One row
    per partition is collected and broadcast.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        {"_range": partition_id, "_shift": start - min_id}
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
    numbered_df = sorted_df.join(broadcast(offsets_df), "_range").withColumn(
        output_col, col("_serial") + col("_shift")
    )
    return numbered_df.drop("_range", "_serial", "_shift")
