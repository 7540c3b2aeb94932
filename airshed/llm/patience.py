"""Patience diff of two short sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence, Set
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index range in ``new`` of each maximal run of items that aligns with a run in ``old``.

    Items that occur exactly once on each side are the anchors. Their longest common subsequence is aligned first,
    then each gap between them is aligned the same way. A gap's common prefix and suffix are matched directly.
    """
    matches: list[Match] = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_gap, new_gap = gaps.pop()
        while old_gap and new_gap and old[old_gap[0]] == new[new_gap[0]]:
            matches.append((old_gap[0], new_gap[0]))
            old_gap, new_gap = old_gap[1:], new_gap[1:]
        while old_gap and new_gap and old[old_gap[-1]] == new[new_gap[-1]]:
            matches.append((old_gap[-1], new_gap[-1]))
            old_gap, new_gap = old_gap[:-1], new_gap[:-1]
        if (
            old_gap
            and new_gap
            and (
                anchors := _longest_increasing_subsequence(
                    _find_anchors(old, new, old_gap, new_gap)
                )
            )
        ):
            matches += anchors
            bounds = [
                (old_gap.start - 1, new_gap.start - 1),
                *anchors,
                (old_gap.stop, new_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]

    diagonals = [
        ((i - rank, j - rank), j) for rank, (i, j) in enumerate(sorted(matches))
    ]
    blocks = (
        [j for _, j in block]
        for _, block in groupby(diagonals, key=lambda entry: entry[0])
    )
    return [range(block[0], block[-1] + 1) for block in blocks]


def find_copied_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable], wanted: Set[Hashable]
) -> list[range]:
    """Return the blocks from :func:`find_common_blocks` plus moved or repeated ones, sorted by position in ``new``.

    A single alignment preserves order on both sides and matches each item at most once. Each unmatched range of
    ``new`` is therefore realigned with all of ``old``, until none contains a ``wanted`` item that occurs in ``old``.
    """
    targets = wanted & set(old)
    blocks: list[range] = []
    gaps = [range(len(new))]
    while gaps:
        gap = gaps.pop()
        items = new[gap.start : gap.stop]
        if not targets.isdisjoint(items):
            matched = [
                gap[block.start : block.stop]
                for block in find_common_blocks(old, items)
            ]
            bounds = [
                gap.start,
                *(bound for block in matched for bound in (block.start, block.stop)),
                gap.stop,
            ]
            gaps += map(range, bounds[::2], bounds[1::2])
            blocks += matched
    return sorted(blocks, key=lambda block: block.start)


def _find_anchors(
    old: Sequence[Hashable], new: Sequence[Hashable], old_gap: range, new_gap: range
) -> list[Match]:
    """Return index pairs of items unique on both sides, falling back to the first occurrences of all common items."""
    first_old = {old[i]: i for i in reversed(old_gap)}
    first_new = {new[j]: j for j in reversed(new_gap)}
    common = first_old.keys() & first_new.keys()
    if not common:
        return []
    counts = Counter(
        [*old[old_gap.start : old_gap.stop], *new[new_gap.start : new_gap.stop]]
    )
    unique = [item for item in common if counts[item] == 2]
    return sorted((first_old[item], first_new[item]) for item in unique or common)


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Return the longest subsequence of anchors whose second index increases, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        predecessors[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and (predecessor := predecessors[subsequence[-1]]):
        subsequence.append(predecessor)
    return subsequence[::-1]
