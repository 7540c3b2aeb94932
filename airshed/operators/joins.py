"""Many-to-one joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

SALTS = 16

# Broadcast threshold in cells (rows * columns). A cell is a key, a number or a small numeric array, so this
# is at most tens of megabytes.
MAX_BROADCAST_CELLS = 1_000_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, salting the join key to reduce skew.

    ``lookup_df`` grows with the data, so it gets no broadcast hint: Spark broadcasts it only below its size
    threshold. Otherwise the salt splits each key into 16 buckets, and because both sides come directly from a
    shuffle, adaptive query execution can split any partitions that are still skewed. The salt is a hash of
    ``spread_by``, so partitioning is deterministic across task retries.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), SALTS))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted_rows.join(salted_lookup_df, [*key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough given ``n_lookup_rows``, else :func:`salted_join`.

    Without a hint, Spark detects that a computed table is small only after it starts shuffling the other side.
    """
    if can_broadcast(lookup_df, n_lookup_rows):
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(rows, lookup_df, key, spread_by, how)


def can_broadcast(table: DataFrame, n_rows: int) -> bool:
    """Return whether a table with at most ``n_rows`` rows is small enough to broadcast."""
    return n_rows * len(table.columns) <= MAX_BROADCAST_CELLS
