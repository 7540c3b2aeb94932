"""Intermediate tables in the shared checkpoint folder, plus size-checked broadcast joins and salted skew joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airshed.operators import joins
from airshed.session import create_small_df
from airshed.sources.folders import create_scratch_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

ROWS_PER_SALT = 256
MAX_SALTS = 4096
MAX_HOT_KEYS = 4096

# Once a table is written, its upstream shuffle files are never read again, so they are cleaned up immediately.
# Tasks process a few megabytes of text at a time, so larger Arrow batches would only waste off-heap memory.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_version() -> Column:
    """Return a hash of ``text`` as ``version``, to distinguish rows with the same ``doc_id`` but different text."""
    return xxhash64("text").alias("version")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also enables column pruning in later
    steps and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    with _temporary_spark_conf(spark, _WRITE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def lasting_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder with :func:`write_table`, keeping it until the application ends."""
    return write_table(
        df, (create_scratch_folder(df.sparkSession, "corpus") / "table").path
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that calls :func:`write_table` in the shared folder. Its tables are deleted on exit."""
    table_ids = count()
    with temporary_folder(spark, "corpus") as folder:
        yield lambda df: write_table(df, (folder / f"table-{next(table_ids)}").path)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a materialized lookup table to ``df``, broadcasting it to avoid a shuffle if its measured size allows.

    Above that size, both sides are shuffled. If ``spread_by`` is given, this uses :func:`skew_join` and ``lookup``
    must have a ``count`` column. Otherwise it uses a sort-merge join, leaving skew to adaptive query execution.
    """
    (n_cells,) = lookup.agg(F.sum(_size_in_cells(struct("*"), lookup.schema))).first()
    if (n_cells or 0) <= joins.MAX_BROADCAST_CELLS:
        return df.join(broadcast(lookup), list(join_keys), how)
    if spread_by is None:
        return df.join(lookup.hint("merge"), list(join_keys), how)
    return skew_join(df, lookup, join_keys, spread_by, sizes=lookup, how=how).drop(
        "salt"
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting hot keys by the hash of ``spread_by`` to distribute them across tasks.

    ``sizes`` holds each join key and its row ``count``. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys
    are broadcast; any other key has at most ``1 / MAX_HOT_KEYS`` of the rows. The result keeps the ``salt`` column
    so that a downstream window can reuse the partitioning.
    """
    key_hash = xxhash64(*join_keys)
    frequent_keys = sizes.filter(col("count") > ROWS_PER_SALT).select(key_hash, "count")
    hot_counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS))
    if not hot_counts:
        return df.join(lookup, list(join_keys), how).withColumn("salt", lit(0))

    records = [
        {"hot_key": hot_key, "salts": min(-(-size // ROWS_PER_SALT), MAX_SALTS)}
        for hot_key, size in hot_counts.items()
    ]
    hot_keys = broadcast(
        create_small_df(df.sparkSession, records, "hot_key long, salts int")
    )
    n_salts = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key_hash == col("hot_key"), "left")
        return joined.withColumn("salt", salt).drop("hot_key", "salts")

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return add_salt(df, pmod(F.hash(spread_by), n_salts)).join(
        replicated_lookup, [*join_keys, "salt"], how
    )


def _size_in_cells(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in eight-byte cells. Arrays are assumed to be numeric."""
    if isinstance(data_type, StructType):
        return sum(
            _size_in_cells(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return 1 + coalesce(array_size(value), lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return 1 + coalesce(octet_length(value), lit(0)) / 8
    return lit(1)


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
