"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpora import Doc, lowered, reference_tokenize


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unresolved_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unresolved_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def build_shingle_sets(docs: list[Doc], size: int) -> dict[int, set]:
    shingle_sets = {}
    for doc_id, text in docs:
        words = lowered(text).encode().split()
        shingle_sets[doc_id] = (
            {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
            if words
            else set()
        )
    return shingle_sets


def find_similar_pairs(
    shingle_sets: dict[int, set], percent: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair meeting the ``percent`` threshold, keyed by (larger id, smaller id)."""
    return {
        (max(left_id, right_id), min(left_id, right_id)): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    }


def similarity_components(docs: list[Doc], size: int = 5, percent: int = 75) -> Counter:
    shingle_sets = build_shingle_sets(docs, size)
    labels = components(list(find_similar_pairs(shingle_sets, percent)))
    return Counter(
        (doc_id, len(shingles), labels.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    )


def find_phrase_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    """Return the start and earliest end position (inclusive) of each match with at most ``slop`` inserted words."""
    matches = []
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        remaining_terms = list(phrase)
        for end, word in enumerate(words[start : start + len(phrase) + slop], start):
            if word == remaining_terms[0] and not (
                remaining_terms := remaining_terms[1:]
            ):
                matches.append((start, end))
                break
    return matches


def measure_contamination(
    text: str | None, items: list[Doc], size: int = 10, slop: int = 2
) -> tuple:
    """Return (word count, exactly matched word count, exact-match item ids, item ids with only near matches)."""
    words = reference_tokenize(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    vocabulary = set(words)
    for item_id, item_text in items:
        terms = reference_tokenize(item_text)
        windows = (
            terms[i : i + size]
            for i in range(max(len(terms) - size + 1, 1) if terms else 0)
        )
        for window in filter(vocabulary.issuperset, windows):
            for start, end in find_phrase_matches(words, window, slop):
                near_ids.add(item_id)
                if end - start < len(window):
                    exact_ids.add(item_id)
                    hit_positions.update(range(start, end + 1))
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(exact_ids - {None})),
        tuple(sorted(near_ids - exact_ids - {None})),
    )


def remove_duplicate_spans(
    docs: list[Doc], min_length: int
) -> dict[Doc, tuple[tuple, bytes]]:
    """Return each document's removed spans and remaining bytes. ``docs`` must be ordered from earliest to latest."""
    seen, results = set(), {}
    for doc in docs:
        data = (doc[1] or "").encode()
        duplicate_mask = [False] * len(data)
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                duplicate_mask[offset : offset + min_length] = [True] * min_length
            seen.add(data[offset : offset + min_length])
        spans = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc] = (
            tuple((offsets[0], offsets[-1] + 1) for offsets in spans),
            remaining_bytes,
        )
    return results
