"""Tests for the positional index and benchmark contamination search, checked against a brute-force scan."""

import hashlib
import random
from collections import Counter

import pytest

from airshed.llm import postings, queries, queries_sql
from airshed.llm.decontamination import (
    build_benchmark_windows,
    find_contamination,
    drop_contaminated,
    find_contamination_in_index,
)
from airshed.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    count_rows,
    run_corpus_sql,
    documents,
    simulate_executor_loss,
    generate_text,
    stored,
)
from tests.support import assert_same_rows, records

ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(report_df, docs, items, **kwargs):
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["item_ids"]),
            tuple(row["near_item_ids"]),
        )
        for row in records(report_df)
    ]
    expected = [
        (doc_id, *brute_force.measure_contamination(text, items, **kwargs))
        for doc_id, text in docs
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_multi_segment_search_matches_brute_force_on_small_vocabulary(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(postings, "CANDIDATES_PER_STEP", 200)
    rng = random.Random(slop)
    docs = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, ", ".join(rng.choices("ABCDEF", k=rng.randrange(2, 9))))
        for item_id in range(25)
    ]
    PositionalIndex.build(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=500
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    report_df = find_contamination_in_index(
        index, documents(spark, items, ITEMS_SCHEMA), window_words=4, slop=slop
    )
    assert_matches_brute_force(report_df, docs, items, size=4, slop=slop)


def test_search_finds_all_matches_with_multiple_phrase_blocks(spark, tmp_path):
    index = PositionalIndex.build(
        documents(spark, [(1, "a b x c d"), (2, "c d e")]), str(tmp_path / "index")
    )
    phrases_df = build_benchmark_windows(
        documents(spark, enumerate(["a b", "b c", "c d", "d c", "e"]), ITEMS_SCHEMA)
    )
    matches_df = index.search(phrases_df, slop=1, phrases_per_block=2)
    expected = [
        (1, 0, True, 0, 1),
        (1, 1, False, 1, 3),
        (1, 2, True, 3, 4),
        (2, 2, True, 0, 1),
        (2, 4, True, 2, 2),
    ]
    assert count_rows(
        matches_df, "doc_id", "item_id", "exact", "first_word", "last_word"
    ) == Counter(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    words = generate_text(1, 14).split()
    leaked_text = " ".join(words)
    prefix = " ".join(words[:7])
    suffix = " ".join(words[7:])
    items = [
        (2, leaked_text),
        (2, leaked_text),
        (10, leaked_text),
        (3, "Just Three words"),
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
    ]
    docs = [
        (1, f"{generate_text(2, 60_000)} {leaked_text}"),
        (2, prefix),
        (3, suffix),
        (4, f"{prefix} inserted {suffix}"),
        (5, None),
        (6, ""),
    ]
    docs += [
        (7, "JUST-three\nwords"),
        (7, "JUST-three\nwords"),
        (7, "clean"),
        (None, leaked_text),
        (None, "a nameless item"),
    ]
    docs_df = documents(spark, docs)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    report_df = find_contamination(docs_df, benchmark_df)
    simulate_executor_loss(spark)
    assert_matches_brute_force(report_df, docs, items)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert count_rows(clean_df, "doc_id", "text") == Counter([*docs[1:6], (7, "clean")])


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), documents(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    report_df = find_contamination(
        documents(spark, [(1, "a"), (2, None)]), documents(spark, [], ITEMS_SCHEMA)
    )
    assert count_rows(report_df, "n_words", "n_hit", "contaminated") == {
        (1, 0, False): 1,
        (0, 0, False): 1,
    }


def test_query_matches_brute_force(spark, small_tables):
    items = stored(small_tables, "FROM benchmark")
    expected = Counter()
    for doc_id, text in stored(small_tables):
        n_words, n_hit, exact_ids, near_ids = brute_force.measure_contamination(
            text, items
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, exact_ids))).encode()
        ).hexdigest()
        expected[
            doc_id, n_words, n_hit, len(exact_ids), digest, n_hit > 0, len(near_ids)
        ] += 1
    assert any(row[2] for row in expected)
    assert (
        count_rows(queries.benchmark_decontamination(spark, small_tables), "*")
        == expected
    )


def test_query_exact_hits_match_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.BENCHMARK_WINDOW_HITS, medium_tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_decontamination(spark, medium_tables).drop("n_near_items"),
        expected,
    )
