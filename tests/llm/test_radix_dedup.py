"""Tests for exact deduplication using radix partitioning."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from airshed.llm import queries, queries_sql
from airshed.llm.radix_dedup import (
    FIRST_DIGIT_BYTES,
    ascii_lower,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from airshed.operators import joins
from tests.llm.corpora import (
    count_rows,
    run_corpus_sql,
    documents,
    simulate_executor_loss,
    lowered,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("broadcast_cells", [joins.MAX_BROADCAST_CELLS, 0])
def test_duplicate_groups_match_grouping_by_full_text(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", broadcast_cells)
    long_text = generate_text(1, 30_000)
    prefix = "x" * FIRST_DIGIT_BYTES
    texts = [
        None,
        "",
        " ",
        "Été",
        "éTé",
        "ÉTé",
        long_text,
        long_text,
        long_text + "a",
        long_text + "b",
        long_text[:-1] + "!",
    ]
    texts += [
        prefix,
        prefix.upper(),
        prefix + "a",
        prefix + "b",
        prefix[1:] + "é",
        prefix[1:] + "è",
        *["hot"] * 600,
    ]
    rows = [
        *enumerate(texts),
        (None, "hot"),
        *[(None, "no id"), (900, "twice")] * 2,
        (900, "own"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowered(text)].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, "extra")
            for rank, doc_id in enumerate(ids)
        )

    result_df = find_duplicate_groups(
        documents(spark, rows), ascii_lower(col("text")), carry=["rest"]
    )
    simulate_executor_loss(spark)
    assert (
        count_rows(result_df, "doc_id", "keep_id", "group_size", "kept", "rest")
        == expected
    )


def test_drop_exact_duplicates_keeps_full_row_with_largest_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (None, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, col("text"))
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == {
        (2, "a"): 1,
        (3, "A"): 1,
        (4, None): 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, []), col("text")).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    assert_same_rows(
        queries.exact_dedup(spark, medium_tables),
        run_corpus_sql(queries_sql.EXACT_DEDUP, medium_tables),
    )
