"""Deduplication, upserts and ranking by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

IS_NEW = "_is_new"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark plans this as a window group limit on both sides of the shuffle. Each task
    emits at most ``n`` rows per group, so a skewed group is never shuffled to a single task in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Nulls sort first; ties must be exact duplicates."""
    # Spark sorts by the key columns before the limit, which is much faster if the first one is not a string.
    dtypes = dict(df.dtypes)
    group_cols = sorted(key, key=lambda column: dtypes[column] == "string")
    return top_n_per_group(
        df, group_cols, [desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def union_stored_and_new(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union stored and new rows by name, allowing missing columns and flagging new rows with :data:`IS_NEW`."""
    flagged_new_df = new_df.withColumn(IS_NEW, lit(True))
    return stored_df.withColumn(IS_NEW, lit(False)).unionByName(
        flagged_new_df, allowMissingColumns=True
    )


def upsert(stored_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new rows, fully replacing stored rows with the same key. Keys must be unique within each input."""
    return keep_last(union_stored_and_new(stored_df, new_df), key, [IS_NEW]).drop(
        IS_NEW
    )
