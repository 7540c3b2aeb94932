"""Tests for shard assignment with a weighted hash tree and slot numbering within shards."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import queries, sharding
from airshed.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
    write_shards,
)
from airshed.llm.tables import lasting_table
from tests.llm.corpora import (
    count_rows,
    documents,
    simulate_executor_loss,
    generate_text,
    stored,
)
from tests.support import to_pandas_frame

N_KEYS = 60_000


def count_shard_transitions(spark, old_tree: Node, new_tree: Node) -> Counter:
    shards_df = (
        spark.range(N_KEYS)
        .select(shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree))
        .toDF("old", "new")
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in shards_df.groupBy("old", "new").count().collect()
        }
    )


def build_topology(first_rack: float = 1.0) -> Node:
    racks = [
        Node("r0", first_rack, [Node(0), Node(1, weight=3)]),
        Node("r1", children=[Node(2)]),
    ]
    draining_rack = Node("r2", children=[Node(3), Node(4, weight=0)])
    return Node(
        "root", children=[Node("west", 2, racks), Node("east", 1, [draining_rack])]
    )


def test_key_distribution_matches_path_weights(spark):
    fractions = {
        old: count / N_KEYS
        for (old, _), count in count_shard_transitions(
            spark, build_topology(), build_topology()
        ).items()
    }
    assert fractions == pytest.approx(
        {0: 1 / 12, 1: 1 / 4, 2: 1 / 3, 3: 1 / 3}, abs=0.01
    )


def test_increasing_rack_weight_rebalances_only_within_its_region(spark):
    moved = {
        pair: count
        for pair, count in count_shard_transitions(
            spark, build_topology(), build_topology(first_rack=3)
        ).items()
        if pair[0] != pair[1]
    }
    assert moved.keys() == {(2, 0), (2, 1)}
    assert sum(moved.values()) / N_KEYS == pytest.approx(
        2 / 3 * (3 / 4 - 1 / 2), abs=0.01
    )


@pytest.mark.parametrize("n_shards", [4, 7, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards):
    moved = [
        pair
        for pair in count_shard_transitions(
            spark, build_balanced_tree(n_shards), build_balanced_tree(n_shards + 1)
        )
        if pair[0] != pair[1]
    ]
    assert set(moved) == {(old, n_shards) for old in range(n_shards % 4, n_shards, 4)}


def test_rejects_tree_with_zero_total_weight_or_duplicate_names(spark):
    for children in ([Node(0, weight=0)], [Node(0), Node(0)]):
        with pytest.raises(ValueError, match="distinct names and some weight"):
            shard_for_key(lit(1), replace(build_topology(), children=children))


def test_slots_are_contiguous_for_edge_cases_and_preserved_on_write(spark, tmp_path):
    rows = [
        *((doc_id, "text") for doc_id in range(300)),
        *((None, f"hot {i}") for i in range(200)),
    ]
    rows += [(1, "text"), (301, None), (302, ""), (303, generate_text(1, 50_000))]
    docs_df = documents(spark, rows).withColumn("slot", lit("old"))
    assigned_df = assign_shards(docs_df, "doc_id", build_topology(), order_by=["text"])
    assigned_pdf = to_pandas_frame(assigned_df)
    assert Counter(assigned_pdf["row"]) == {"extra": len(rows)}
    assert assigned_pdf.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard")["slot"]
    )

    write_shards(
        assign_shards(
            documents(spark, rows[::-1]), "doc_id", build_topology(), ["text"]
        ),
        str(tmp_path / "out"),
        50,
    )
    columns = ("doc_id", "text", "shard", "slot")
    assert count_rows(
        spark.read.parquet(str(tmp_path / "out")), *columns
    ) == count_rows(assigned_df, *columns)


def test_skewed_duplicate_rows_are_split_into_small_groups_for_numbering(
    spark, monkeypatch
):
    materialized_dfs = []

    def spy_lasting_table(df):
        materialized_dfs.append(lasting_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sharding, "lasting_table", spy_lasting_table)
    docs_df = documents(
        spark, [*((doc_id, "text") for doc_id in range(1_000)), *[(None, "hot")] * 500]
    )
    assigned_df = assign_shards(docs_df, "doc_id", build_topology(), rows_per_piece=50)
    group_sizes = count_rows(materialized_dfs[-1], "shard", "stratum", "piece")
    assert (group_sizes.total(), len(group_sizes), max(group_sizes.values()) < 100) == (
        500,
        10,
        True,
    )

    simulate_executor_loss(spark)
    columns = ("doc_id", "text", "shard", "slot")
    assert assigned_df.columns == [*docs_df.columns, "shard", "slot"]
    assert count_rows(assigned_df, *columns) == count_rows(
        assign_shards(docs_df, "doc_id", build_topology()), *columns
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", build_topology()).isEmpty()


def test_query_assigns_every_document_without_python_udfs(spark, medium_tables, capsys):
    result_df = queries.hash_tree_sharding(spark, medium_tables)
    result_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in stored(medium_tables)
    ]
    assert count_rows(result_df, "doc_id", "size", "text_crc32") == Counter(expected)
    result_pdf = to_pandas_frame(result_df)
    assert set(result_pdf["shard"]) == set(range(40))
    assert set(result_pdf.query("shard != grown_shard")["grown_shard"]) == {40}
