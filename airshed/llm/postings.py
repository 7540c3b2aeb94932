"""Vectorised posting list intersection for matching many phrases against one index segment."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import (
    iter_bounded_ranges,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

CANDIDATES_PER_STEP = 250_000

_POSITION = 0xFFFFFFFF


class Phrases(NamedTuple):
    """Phrases as rows of term codes. Shorter phrases are padded by repeating the last term at the same offset."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, lengths: np.ndarray, items: np.ndarray) -> "Phrases":
        """Build phrases from their concatenated term codes."""
        columns = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        return cls(
            codes[sizes_to_offsets(lengths)[:-1, None] + columns], lengths, items
        )


class Spans(NamedTuple):
    """Inclusive position ranges where an item's phrases match."""

    item: np.ndarray
    exact: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping spans that have the same ``item`` and ``exact`` flag."""
        group_key = (self.item.astype(np.int64) * 2 + self.exact) << 32
        order = np.argsort(group_key + self.first)
        first = (group_key + self.first)[order]
        max_last = np.maximum.accumulate((group_key + self.last)[order])
        starts, sizes = find_runs(np.cumsum(first > np.roll(max_last, 1)))
        head_idx = order[starts]
        return Spans(
            self.item[head_idx],
            self.exact[head_idx],
            self.first[head_idx],
            max_last[starts + sizes - 1] & _POSITION,
        )


class PostingLists(NamedTuple):
    """Postings as sorted ``term << 32 | position`` keys ending in a large sentinel, plus per-term counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def decode(
        cls, terms: np.ndarray, gaps: Sequence[bytes], n_terms: int
    ) -> "PostingLists":
        """Decode delta-encoded posting lists for ascending term codes. Other codes below ``n_terms`` have no postings."""
        sizes = np.array([len(blob) // 4 for blob in gaps], np.int64)
        prefix_sums = sizes_to_offsets(np.frombuffer(b"".join(gaps), "<u4"))
        keys = prefix_sums[1:] + np.repeat(
            (terms << 32) - prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        counts = np.zeros(n_terms, np.int64)
        counts[terms] = sizes
        return cls(np.append(keys, 1 << 62), counts)

    def find(self, phrases: Phrases, slop: int, barriers: np.ndarray) -> Spans:
        """Return merged match spans, excluding matches that cross a position in ``barriers`` (sorted ascending)."""
        min_counts = self.counts[phrases.terms].min(axis=1)
        spans = []
        for start, stop in iter_bounded_ranges(
            min_counts * (slop + 1), CANDIDATES_PER_STEP
        ):
            candidate_idx = start + np.flatnonzero(min_counts[start:stop])
            batch = Phrases(*(field[candidate_idx] for field in phrases))
            phrase_idx, first, last = self._in_order(
                batch, *self._intersect(batch, slop), slop
            )
            in_bounds = np.searchsorted(barriers, first) == np.searchsorted(
                barriers, last
            )
            phrase_idx = phrase_idx[in_bounds]
            first = first[in_bounds]
            last = last[in_bounds]
            spans.append(
                Spans(
                    batch.items[phrase_idx],
                    last - first < batch.lengths[phrase_idx],
                    first,
                    last,
                ).merged()
            )
        return Spans(*map(np.concatenate, zip(*spans))).merged()

    def _intersect(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(phrase_idx, start)`` candidates where every term occurs at its offset or up to ``slop`` later.

        Candidates come from the rarest term's posting list, shifted back by its offset. The other terms filter them
        in order of increasing frequency, so the long posting lists of common terms are probed rather than scanned.
        """
        frequency_order = np.argsort(self.counts[phrases.terms], axis=1)
        terms = np.take_along_axis(phrases.terms, frequency_order, axis=1)
        offsets = np.minimum(frequency_order, phrases.lengths[:, None] - 1)

        sizes = self.counts[terms[:, 0]]
        phrase_idx = np.repeat(np.arange(len(terms)), sizes)
        start = (
            self.keys[concat_ranges(sizes_to_offsets(self.counts)[terms[:, 0]], sizes)]
            & _POSITION
        ) - offsets[phrase_idx, 0]
        slop_starts = start[:, None] - np.arange(slop + 1)
        candidates = np.sort(
            ((phrase_idx << 32)[:, None] + slop_starts)[slop_starts >= 0]
        )
        candidates = candidates[find_runs(candidates)[0]]
        phrase_idx = candidates >> 32
        start = candidates & _POSITION

        for rank in range(1, terms.shape[1]):
            expected = start + offsets[phrase_idx, rank]
            within_slop = (
                self._next(terms[phrase_idx, rank], expected) - expected <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _in_order(
        self, phrases: Phrases, phrase_idx: np.ndarray, first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates whose terms occur in order within ``slop``, each with its earliest end position."""
        last = first - 1
        for offset in range(phrases.terms.shape[1]):
            last = np.where(
                offset < phrases.lengths[phrase_idx],
                self._next(phrases.terms[phrase_idx, offset], last + 1),
                last,
            )
            within_slop = last - first - offset <= (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        return phrase_idx, first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a value >= 2**32 if there is none."""
        base = terms << 32
        return self.keys[np.searchsorted(self.keys, base + positions)] - base
