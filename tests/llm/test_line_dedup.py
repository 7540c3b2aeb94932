"""Tests for patience diff and the removal of duplicate line blocks from later documents."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.line_dedup import MIN_BLOCK_BYTES, remove_repeated_blocks
from airshed.llm.patience import find_common_blocks, find_copied_blocks
from tests.llm.corpora import (
    count_rows,
    documents,
    simulate_executor_loss,
    generate_text,
    stored,
)
from tests.support import records

A, B, C, D, E, F, G = (generate_text(seed, 8) for seed in range(7))


def text(*lines: str) -> str:
    return "\n".join(lines)


def is_subsequence(candidate, sequence) -> bool:
    remaining = iter(sequence)
    return all(item in remaining for item in candidate)


def lcs_length(old, new) -> int:
    current_row = [0] * (len(new) + 1)
    for old_item in old:
        previous_row = list(current_row)
        for i, new_item in enumerate(new):
            current_row[i + 1] = (
                previous_row[i] + 1
                if old_item == new_item
                else max(previous_row[i + 1], current_row[i])
            )
    return current_row[-1]


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_common_blocks_occur_in_both_sequences_in_order(old, new):
    blocks = [new[block.start : block.stop] for block in find_common_blocks(old, new)]
    assert all(block in old for block in blocks)
    assert is_subsequence("".join(blocks), old)
    assert bool(blocks) == bool(set(old) & set(new))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_unique_items_align_as_longest_common_subsequence(old, new):
    assert sum(map(len, find_common_blocks(old, new))) == lcs_length(old, new)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert find_common_blocks("U}}}x", "y}}}U") == [range(4, 5)]


@given(
    st.text("abcde", max_size=25),
    st.text("abcdef", max_size=25),
    st.sets(st.sampled_from("abcdef")),
)
def test_copied_blocks_cover_each_target_item_once(old, new, target_items):
    blocks = find_copied_blocks(old, new, target_items)
    covered_positions = [position for block in blocks for position in block]
    assert covered_positions == sorted(set(covered_positions))
    assert all(new[block.start : block.stop] in old for block in blocks)
    assert {
        position
        for position, item in enumerate(new)
        if item in target_items and item in old
    } <= set(covered_positions)


def test_moved_block_is_detected_as_single_block():
    assert find_copied_blocks("abcdefg", "efg-abcd", set("abcdefg")) == [
        range(3),
        range(4, 8),
    ]


def test_removes_duplicate_blocks_from_later_documents(spark):
    long_doc_lines = [generate_text(seed, 5) for seed in range(100, 3_100)]
    cases = [
        (1, text(A, "}", B, "", C), text(A, "}", B, "", C)),
        (2, text(D, A, "}", B, "", C, E), text(D, E)),
        (3, text(A, "}", B, "", C), ""),
        (4, text("own", "}", "end", ""), text("own", "}", "end", "")),
        (5, text(f"  {A}\r", "between", E), "between"),
        (6, text(F, F), text(F, F)),
        (7, text(G, D), G),
        (7, text(G, D), G),
        (7, text("other", G), text("other", G)),
        (8, None, None),
        (9, "", ""),
        (None, A, A),
        (10, text(*long_doc_lines), text(*long_doc_lines)),
        (
            11,
            text("new first line", *long_doc_lines[5:], "new last line"),
            text("new first line", "new last line"),
        ),
        (12, text(C, "reordered", B, A, C), "reordered"),
    ]
    cases += [
        (doc_id, text(f"page {doc_id}", B), f"page {doc_id}")
        for doc_id in range(100, 700)
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    result_df = remove_repeated_blocks(docs_df)
    simulate_executor_loss(spark)
    assert result_df.columns == docs_df.columns
    assert count_rows(result_df, "doc_id", "text", "removed") == Counter(
        (doc_id, expected_text, "extra") for doc_id, _, expected_text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_blocks(documents(spark, [])).isEmpty()


def test_query_keeps_first_occurrences_and_removes_long_duplicate_lines(
    spark, medium_tables
):
    results = records(queries.aligned_line_dedup(spark, medium_tables), "doc_id")
    seen = {""}
    n_duplicates_before = 0
    n_duplicates_after = 0
    for (_, original_text), result in zip(
        sorted(stored(medium_tables)), results, strict=True
    ):
        original_lines, result_lines = (
            [line.strip(" \t\r") for line in doc_text.split("\n")]
            for doc_text in (original_text, result["text"])
        )
        assert [line for line in result_lines if line not in seen] == [
            line for line in original_lines if line not in seen
        ]
        assert result["n_removed"] == len(original_text.encode()) - len(
            result["text"].encode()
        )
        n_duplicates_before += sum(
            line in seen and len(line) >= MIN_BLOCK_BYTES
            for line in set(original_lines)
        )
        n_duplicates_after += sum(
            line in seen and len(line) >= MIN_BLOCK_BYTES for line in set(result_lines)
        )
        seen.update(original_lines)
    assert n_duplicates_before > 0
    assert n_duplicates_after == 0
