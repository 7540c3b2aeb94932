"""Exact deduplication by most-significant-digit radix partitioning. Compares raw bytes, never digests."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    substring,
    when,
)

from airshed.llm.tables import Store, lasting_table, lookup_join, working_tables

# A radix digit is a run of bytes. Most texts differ within the first digit, and texts with a common prefix are
# likely to keep matching, so the digit width grows at each level.
FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 4 << 20


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""

    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(lower, "string")(text)


def find_duplicate_groups(
    docs: DataFrame, content: Column, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each row of ``docs``.

    Rows with byte-identical ``content`` form a group, and the row with the largest id is kept. Rows are first
    grouped by length. Each level splits the groups by their next digit. A row is resolved once it is unique or
    fully read, so only the remaining bytes of unresolved rows reach the next level. Groups are counted by partial
    aggregation and joined back with a size-checked broadcast or a salted join, so no task holds a whole group.

    Null content is treated as empty. A null id ranks below all others. Duplicate rows each count, and exactly one
    row per group is kept, even among rows with the same id. Empty input returns no rows.
    """
    pending = docs.select(
        "doc_id",
        struct("doc_id", *carry).alias("carried"),
        coalesce(content.cast("binary"), lit(b"")).alias("rest"),
    ).withColumns(
        {"node": octet_length("rest").cast("long"), "row": lit(None).cast("long")}
    )
    carry_cols = [
        col("carried")[name].alias(name)
        for name in pending.schema["carried"].dataType.names[1:]
    ]

    with working_tables(docs.sparkSession) as materialize:
        resolved, digit_bytes = [], FIRST_DIGIT_BYTES
        while True:
            level = _split_by_next_digit(pending, digit_bytes, materialize)
            resolved.append(
                level.filter(isnull("rest")).select(
                    "doc_id", "keep_id", "group_size", "kept", *carry_cols
                )
            )
            pending = level.filter(isnotnull("rest")).select(pending.columns)
            if pending.isEmpty():
                return lasting_table(reduce(DataFrame.union, resolved))
            digit_bytes = min(digit_bytes * DIGIT_GROWTH, MAX_DIGIT_BYTES)


def drop_exact_duplicates(docs: DataFrame, content: Column) -> DataFrame:
    """Return the kept row of each group from :func:`find_duplicate_groups`, with all its columns."""
    return (
        find_duplicate_groups(docs, content, [struct("*").alias("whole")])
        .filter("kept")
        .select("whole.*")
    )


def _split_by_next_digit(
    df: DataFrame, digit_bytes: int, materialize: Store
) -> DataFrame:
    """Assign each row to a child of its node by its next digit. ``rest`` is null once the row is resolved.

    A row gets its tie-breaker id when it is first materialized, so no duplicate group is resolved before then.
    """
    df = df.withColumn("digit", substring("rest", 1, digit_bytes))
    children = df.groupBy("node", "digit").agg(
        count("*").alias("count"), F.max(struct("doc_id", "row")).alias("keeper")
    )
    candidate_groups = materialize(
        children.filter("count > 1").withColumn("child", monotonically_increasing_id())
    )
    is_unique = isnull("child")
    is_pending = ~is_unique & (isnull("row") | (octet_length("rest") > digit_bytes))
    return materialize(
        lookup_join(
            df, candidate_groups, ["node", "digit"], "left", spread_by="doc_id"
        ).select(
            "doc_id",
            "carried",
            when(is_pending, substr("rest", lit(digit_bytes + 1))).alias("rest"),
            col("child").alias("node"),
            monotonically_increasing_id().alias("row"),
            coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            coalesce("count", lit(1)).alias("group_size"),
            (is_unique | (col("keeper.row") == col("row"))).alias("kept"),
        )
    )
