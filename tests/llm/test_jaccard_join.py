"""Tests for the Jaccard self-join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from airshed.llm import jaccard_join, queries, queries_sql
from airshed.llm.jaccard_join import (
    drop_near_duplicates,
    find_similarity_components,
    find_similarity_links,
)
from airshed.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import (
    count_rows,
    run_corpus_sql,
    documents,
    replace_random_words,
    simulate_executor_loss,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each step of the join."""
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return pair_counts


def test_finds_links_missed_by_pivots_with_broadcast_disabled(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 0)
    rng = random.Random(6)
    docs = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(5, 11))))
        for doc_id in range(300)
    ]
    expected = brute_force.similarity_components(docs, size=1, percent=66)
    assert 20 < sum(doc_id != component for doc_id, _, component in expected) < 200
    assert (
        count_rows(
            find_similarity_components(
                documents(spark, docs), shingle_words=1, threshold=0.66
            ),
            "*",
        )
        == expected
    )
    assert len(compared) == 2


def test_large_near_duplicate_group_needs_few_comparisons_per_document(spark, compared):
    base_text = generate_text(1, 140)
    shared_passage = generate_text(2, 60)
    docs = [
        (doc_id, replace_random_words(base_text, doc_id, 1 + doc_id % 5))
        for doc_id in range(700)
    ]
    docs += [
        (doc_id, f"{shared_passage} {generate_text(doc_id, 8 + doc_id % 12)}")
        for doc_id in range(1_000, 1_300)
    ]
    assert count_rows(
        find_similarity_components(documents(spark, docs)), "*"
    ) == brute_force.similarity_components(docs)
    assert sum(compared) < 15 * len(docs)


def test_handles_threshold_boundaries_transitive_links_and_edge_cases(spark):
    words = generate_text(3, 12).split()
    chain_words = generate_text(4, 200).split()
    long_text = generate_text(5, 40_000)
    texts = [
        *(" ".join(words[:size]) for size in (8, 7, 6)),
        None,
        "",
        " \n",
        " \n",
        "A b",
        "a\tB",
        "a b c",
    ]
    texts += [
        "É",
        "é",
        "x " * 50,
        "x " * 6,
        long_text,
        replace_random_words(long_text, 1, 500),
        replace_random_words(long_text, 2, 3_000),
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in (40, 0, 20, 10, 30, 100)
    ]
    docs = list(enumerate(texts))
    result_df = find_similarity_components(
        documents(spark, [*docs, docs[0], docs[3], (None, long_text)])
    )
    simulate_executor_loss(spark)
    assert count_rows(result_df, "*") == brute_force.similarity_components(docs)
    assert {(1, 3, 0), (2, 2, 2), (18, 96, 17)} <= count_rows(result_df, "*").keys()


def test_returns_and_counts_all_links_without_expanding_duplicates(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(5, 11))) for _ in range(150)
    ]
    docs = list(
        enumerate([*texts, *[texts[0]] * 300, f"{texts[0]} z", None, "", "on its own"])
    )
    shingle_sets = brute_force.build_shingle_sets(docs, size=1)
    links = brute_force.find_similar_pairs(shingle_sets, percent=66)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    n_links = Counter(doc_id for link in links for doc_id in link)
    expected = Counter(
        (*link, similarity)
        for link, similarity in links.items()
        if all(representatives[doc_id] == doc_id for doc_id in link)
    )
    assert len(expected) > 100

    docs_df = documents(spark, [*docs, docs[1], (None, texts[1])])
    pairs_df, members_df = find_similarity_links(
        docs_df, shingle_words=1, threshold=0.66
    )
    simulate_executor_loss(spark)
    assert count_rows(pairs_df, "doc_id", "other_id", "similarity") == expected
    assert count_rows(
        members_df, "doc_id", "n_shingles", "representative", "n_links"
    ) == Counter(
        (doc_id, len(shingles), representatives[doc_id], n_links[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def test_empty_input_returns_no_links(spark):
    assert all(df.isEmpty() for df in find_similarity_links(documents(spark, [])))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = generate_text(7, 100)
    rows = [
        (2, base_text),
        (1, replace_random_words(base_text, 1, 1)),
        (3, base_text),
        (4, None),
        (5, None),
        *[(6, "twice"), (None, "no id")] * 2,
    ]
    docs_df = documents(
        spark, [*rows, (None, "another"), (7, "one text"), (7, "a second text")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 5, 6, 7, None, None)
    )


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.NGRAM_JACCARD_JOIN, medium_tables)
    assert_same_rows(queries.ngram_jaccard_join(spark, medium_tables), expected)
