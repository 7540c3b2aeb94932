"""Tests for token counting and best-fit bin packing with multiple sequence lengths."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from airshed.llm.tokens import Tokenizer
from tests.llm.corpora import count_rows, documents, generate_text
from tests.support import records

COST_BY_CAPACITY = {8: 12.0, 16: 18.0, 32: 40.0}
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def assert_valid_bins(placements: list[dict], costs) -> None:
    bins = defaultdict(list)
    for placement in sorted(placements, key=lambda placement: placement["bin_offset"]):
        assert placement["bin_offset"] == sum(bins[placement["bin_id"]])
        bins[placement["bin_id"]].append(placement["n_tokens"])
    for placement in placements:
        assert placement["bin_tokens"] == sum(bins[placement["bin_id"]])
        assert placement["capacity"] == min(
            capacity for capacity in costs if capacity >= placement["bin_tokens"]
        )


@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_linear_scan_of_open_bins(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            free_space.append(
                min(
                    (c for c in COST_BY_CAPACITY if c >= size),
                    key=lambda c: COST_BY_CAPACITY[c] / min(c, sum(sizes[i:])),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COST_BY_CAPACITY)[0] == expected


def test_opens_bin_with_lowest_cost_per_token_then_shrinks_to_fit():
    assert pack_best_fit([20, 9, 7, 7, 3], COST_BY_CAPACITY) == (
        [0, 0, 1, 1, 0],
        [0, 20, 0, 7, 29],
        [32, 14],
        [32, 16],
    )
    assert pack_best_fit([7, 12], COST_BY_CAPACITY) == (
        [0, 1],
        [0, 0],
        [7, 12],
        [8, 16],
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(400)]
    rows += [
        (500, 5_000),
        (501, 64),
        (None, 5),
        (None, 5),
        *[(502, 9)] * 200,
        (503, 0),
        (504, None),
        (505, -1),
    ]
    placements = records(
        pack_documents(
            documents(spark, rows, LENGTHS_SCHEMA),
            COST_BY_CAPACITY,
            pieces_per_group=50,
        ),
        "bin_id",
        "bin_offset",
    )
    assert_valid_bins(placements, COST_BY_CAPACITY)
    packed_tokens = Counter(
        (p["doc_id"], p["token_start"] + offset)
        for p in placements
        for offset in range(p["n_tokens"])
    )
    assert packed_tokens == Counter(
        (doc_id, offset) for doc_id, length in rows for offset in range(length or 0)
    )
    assert (
        max(Counter(placement["bin_id"] >> 32 for placement in placements).values())
        < 100
    )

    reordered_df = documents(spark, rows[::-1], LENGTHS_SCHEMA).coalesce(1)
    assert (
        records(
            pack_documents(reordered_df, COST_BY_CAPACITY, pieces_per_group=50),
            "bin_id",
            "bin_offset",
        )
        == placements
    )


def test_fragment_based_token_counts_match_full_text_encoding(spark, tokenizer):
    rng = random.Random(4)
    fragments = [*"aZ' \n\t.7é\xa0語\x1f", "'s", "'ll", "  ", "!?", "<|endoftext|>"]
    texts = [
        None,
        "",
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    docs_df = documents(spark, enumerate(texts))
    expected_df = tokenizer.encode(docs_df).selectExpr(
        "doc_id", "size(tokens) AS n_tokens"
    )
    assert count_rows(tokenizer.lengths(docs_df), "doc_id", "n_tokens") == count_rows(
        expected_df, "doc_id", "n_tokens"
    )
    assert records(tokenizer.encode(documents(spark, [(1, "Hello world")])))[0][
        "tokens"
    ] == [15496, 995, 50256]


def test_assembled_sequences_preserve_document_tokens(spark, tokenizer):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, "short"),
            (2, "short"),
            (None, "no id"),
            (3, None),
        ],
    )
    tokens_df = tokenizer.encode(docs_df)
    actual_chunks = Counter()
    for sequence in records(
        assemble_sequences(
            pack_documents(tokenizer.lengths(docs_df), COST_BY_CAPACITY),
            tokens_df,
            padding=-1,
        )
    ):
        assert len(sequence["tokens"]) in COST_BY_CAPACITY
        unpadded_tokens = [token for token in sequence["tokens"] if token >= 0]
        for doc_id, start, stop in zip(
            sequence["doc_ids"], sequence["starts"], [*sequence["starts"][1:], None]
        ):
            actual_chunks[doc_id, *unpadded_tokens[start:stop]] += 1
    expected_chunks = (
        (doc_id, *doc_tokens[i : i + 32])
        for doc_id, doc_tokens in tokens_df.collect()
        for i in range(0, len(doc_tokens), 32)
    )
    assert actual_chunks == Counter(expected_chunks)


def test_empty_input_returns_no_bins(spark, tokenizer):
    assert pack_documents(tokenizer.lengths(documents(spark, []))).isEmpty()


def test_query_packs_sample_with_low_padding_overhead(spark, medium_tables):
    placements = records(queries.best_fit_packing(spark, medium_tables))
    assert_valid_bins(placements, SEQUENCE_COSTS)
    capacities = {
        placement["bin_id"]: placement["capacity"] for placement in placements
    }
    assert len(set(capacities.values())) > 2
    assert sum(placement["n_tokens"] for placement in placements) > 0.99 * sum(
        capacities.values()
    )
