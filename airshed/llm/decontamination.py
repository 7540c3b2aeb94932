"""Detect documents that contain benchmark passages by searching a positional index of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from airshed.llm.positional_index import PositionalIndex, tokenize
from airshed.llm.tables import lasting_table, text_version
from airshed.sources.folders import temporary_folder

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` per sliding window of ``window_words`` words. A shorter item is one window."""
    items = benchmark.select("item_id", tokenize(col("text")).alias("terms"))
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts))
    return windows.select(
        "item_id", F.slice("terms", col("start"), window_words).alias("terms")
    )


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Report the overlap between each indexed row and the benchmark ``(item_id, text)``.

    Returns ``doc_id``, ``version``, ``n_words``, ``n_hit`` (words covered by an exact window match),
    ``spans`` (those matches), ``item_ids`` (their items), ``near_item_ids`` (items that match only with up to
    ``slop`` words inserted) and ``contaminated`` (whether there is any exact match).

    Null and empty texts have no words, in both documents and items. Every indexed row gets its own result, even with
    a null or duplicate id. Items that share an id count as one; an item with a null id matches but is not listed.
    """
    matches = index.search(build_benchmark_windows(benchmark, window_words), slop)
    is_exact = col("exact")
    matches_per_row = matches.groupBy("segment", "start").agg(
        sort_array(
            collect_set(when(is_exact, struct("first_word", "last_word")))
        ).alias("spans"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
        sort_array(collect_set("item_id")).alias("any_item_ids"),
    )
    joined = index.documents().join(matches_per_row, ["segment", "start"], "left")
    joined = joined.withColumns(
        {
            name: coalesce(name, array())
            for name in ("spans", "item_ids", "any_item_ids")
        }
    )
    return joined.select(
        "doc_id",
        "version",
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
        array_except("any_item_ids", "item_ids").alias("near_item_ids"),
        (size("spans") > 0).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`find_contamination_in_index` on it."""
    with temporary_folder(docs.sparkSession, "index") as folder:
        index = PositionalIndex.build(docs, (folder / "postings").path)
        return lasting_table(
            find_contamination_in_index(index, benchmark, window_words, slop)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain an exact match of a benchmark window, preserving all columns."""
    join_key = struct("doc_id", "version").alias("key")
    contaminated = (
        find_contamination(docs, benchmark, window_words, slop=0)
        .filter("contaminated")
        .select(join_key)
        .distinct()
    )
    keyed_docs = docs.select("doc_id", text_version(), struct("*").alias("row")).select(
        join_key, "row"
    )
    return keyed_docs.join(lasting_table(contaminated), "key", "anti").select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted in ascending order."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["last_word"] + 1)
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["first_word"]),
            max_end,
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]
