"""Tests for working tables, skew joins, duplicate key detection and connected components."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airshed.llm import repeats
from airshed.llm.components import find_connected_components
from airshed.llm.tables import ROWS_PER_SALT, lookup_join, skew_join, working_tables
from airshed.llm.words import ALL_BUT_WHITESPACE, LETTERS_AND_DIGITS, split_words
from airshed.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import count_rows, documents, lowered, reference_tokenize


@pytest.fixture
def store(spark):
    with working_tables(spark) as materialize:
        yield materialize


@given(
    st.lists(st.text(alphabet="aZ9 \n\t\x0b\x1c\x00_-É\xa0İ") | st.text(), min_size=1)
)
def test_split_words_matches_reference_tokenizers(texts):
    def tokenize(word_chars):
        words = split_words([text.encode() for text in texts], word_chars)
        return [
            words.vocabulary.take(codes).to_pylist()
            for codes in np.split(words.codes, words.bounds[1:-1])
        ]

    assert tokenize(LETTERS_AND_DIGITS) == [
        [word.encode() for word in reference_tokenize(text)] for text in texts
    ]
    assert tokenize(ALL_BUT_WHITESPACE) == [
        lowered(text).encode().split() for text in texts
    ]


def test_working_tables_deletes_files_and_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with working_tables(spark) as materialize:
        (file,) = (
            Path(urlparse(uri).path)
            for uri in materialize(spark.range(3).coalesce(1)).inputFiles()
        )
        assert file.exists()
    assert not file.exists()
    assert spark.conf.get(config_key) == original_value


def test_skew_join_salts_hot_key_without_losing_rows(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    key_counts_df = skewed_df.groupBy("key").count().filter("key < 5000")
    joined_df = skew_join(
        skewed_df, key_counts_df, ["key"], "id", sizes=key_counts_df, how="left"
    )
    assert count_rows(joined_df, "id", "count") == count_rows(
        skewed_df.join(key_counts_df, "key", "left"), "id", "count"
    )
    assert max(count_rows(joined_df, "key", "salt").values()) < 2 * ROWS_PER_SALT


@pytest.mark.parametrize(
    ("width", "strategy"), [(8, "BroadcastHashJoin"), (8_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_data_size_not_file_size(
    spark, store, monkeypatch, capsys, width, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 1_000)
    lookup_df = store(
        spark.range(100).selectExpr(
            "id", f"struct(repeat('x', {width}) AS text) AS fact"
        )
    )
    joined_df = lookup_join(spark.range(50, 200), lookup_df, ["id"], "left")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert count_rows(joined_df, "fact.text") == {("x" * width,): 50, (None,): 100}


@pytest.mark.parametrize("fan_out", [repeats.FAN_OUT, 5])
def test_finds_all_duplicate_keys_within_and_across_slices(spark, monkeypatch, fan_out):
    def extract_keys(batch):
        keys = np.array(
            [int(text) for text in batch["text"].to_pylist()], np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        return keys, {"doc_id": batch["doc_id"].to_numpy()}

    monkeypatch.setattr(repeats, "SLICE_BYTES", 100)
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = random.Random(1)
    values = [
        rng.choice([7, rng.randrange(30), rng.randrange(4_000)]) for _ in range(3_000)
    ]
    docs_df = documents(spark, enumerate(map(str, values))).select("doc_id", "text")
    duplicates_df = repeats.find_repeated_occurrences(
        docs_df, extract_keys, "doc_id long", bytes_per_key=3
    )
    assert count_rows(duplicates_df, "doc_id") == {
        (doc_id,): 1 for doc_id, value in enumerate(values) if values.count(value) > 1
    }


def test_connected_components_of_path_star_and_random_graphs(spark, store):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_400)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges += [(rng.randrange(-200, -100), rng.randrange(-100, -1)) for _ in range(90)]
    components_df = find_connected_components(
        documents(spark, edges, "a long, b long").select("a", "b"), store
    )
    expected = {
        (node, root): 1
        for node, root in brute_force.components(edges).items()
        if node != root
    }
    assert count_rows(components_df, "node", "parent") == expected
