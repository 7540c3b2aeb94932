"""Tests comparing Burrows-Wheeler LCP arrays and substring deduplication with brute-force results."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries, substring_dedup
from airshed.llm.anchors import split_anchored_chunks
from airshed.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from airshed.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    count_rows,
    documents,
    replace_random_words,
    simulate_executor_loss,
    generate_text,
    stored,
)
from tests.support import records

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=60
).map(bytes)


def count_dedup_results(result_df) -> Counter:
    return Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["stop"]) for span in row["spans"]),
            row["kept"],
        )
        for row in records(result_df)
    )


@settings(deadline=None, max_examples=300)
@given(
    small_alphabet_bytes,
    st.integers(1, 4),
    small_alphabet_bytes | st.just(b""),
    st.integers(1, 45),
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(
    pattern, repeats, tail, limit
):
    text = pattern * repeats + tail
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1), st.integers(1, 12))
def test_chunks_cover_each_window_once_and_identical_windows_share_anchor(
    texts, window_size
):
    texts = [text.ljust(window_size, b"\x01") for text in texts]
    anchors, covered = {}, []
    for text_index, start, n_windows, anchor_offset, anchor in zip(
        *(field.tolist() for field in split_anchored_chunks(texts, window_size))
    ):
        for offset in range(start, start + n_windows):
            covered.append((text_index, offset))
            window_anchor = (anchor, start + anchor_offset - offset)
            assert (
                anchors.setdefault(
                    texts[text_index][offset : offset + window_size], window_anchor
                )
                == window_anchor
            )
    assert covered == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_dedup_handles_boundaries_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 60).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 30_000)
    texts = [
        f"<{passage}>",
        f"({passage[:100]})",
        f"[{passage[:99]}]",
        passage[150:210],
        passage[210:270],
        None,
        "",
    ]
    texts += [
        "z" * 100,
        "z" * 40_000,
        "é" * 51,
        "é" * 49 + "è",
        "abc" * 200,
        f"{passage[:100]}{passage[200:300]}!",
    ]
    texts += [
        long_text,
        long_text,
        f"shifted {replace_random_words(long_text, 1, 300)}",
        f"{generate_text(3, 40)} {generate_text(3, 40)}",
    ]
    docs = list(enumerate(texts, start=-3))
    expected = remove_duplicate_spans(docs, 100) | {
        (None, long_text): ((), long_text.encode())
    }
    rows = [*docs[::-1], docs[0], docs[1], (None, long_text)]
    result_df = remove_repeated_passages(documents(spark, rows))
    simulate_executor_loss(spark)
    assert count_dedup_results(result_df) == Counter(
        (doc[0], *expected[doc]) for doc in rows
    )


@pytest.mark.parametrize("length", [1, 16])
def test_splitting_skewed_anchor_groups_preserves_results(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "MAX_CORE_BYTES", 100)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 300)
    monkeypatch.setattr(substring_dedup, "SECTION_WINDOWS", 50)
    rng = random.Random(length)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(200)
    ]
    expected = Counter(
        (doc[0], *result)
        for doc, result in remove_duplicate_spans(docs, length).items()
    )
    assert (
        count_dedup_results(remove_repeated_passages(documents(spark, docs), length))
        == expected
    )


def test_shared_passage_is_removed_from_only_one_of_two_texts_with_same_id(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=150))
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"x{passage}"), (1, f"y{passage}")])
    )
    assert sorted(spans for _, spans, _ in count_dedup_results(result_df)) == [
        (),
        ((1, 151),),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    expected = Counter()
    for (doc_id, text), (spans, deduplicated) in remove_duplicate_spans(
        sorted(stored(small_tables)), 100
    ).items():
        n_bytes = len(text.encode())
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        ] += 1
    assert count_rows(queries.suffix_array_dedup(spark, small_tables), "*") == expected
