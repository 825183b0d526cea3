"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for index in range(start, end):
        positions[items[index]] = None if items[index] in positions else index
    return {item: index for item, index in positions.items() if index is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``matches`` whose right indices are increasing.

    ``matches`` must be sorted by left index. Uses patience sorting: each match goes on the leftmost
    pile whose top is greater, with a back pointer to the top of the previous pile.
    """
    pile_tops, nodes = [], [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        nodes[pile + 1 : pile + 2] = [(match, nodes[pile])]
    subsequence, node = [], nodes[-1]
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in increasing order on both sides.

    Matches the common prefix and suffix first, then anchors on the longest common subsequence of
    unique items between them. The gaps around those anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, 0, len(left), len(right))]
    while gaps:
        i, j, left_end, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        left_unique, right_unique = _unique_positions(
            left, i, left_end
        ), _unique_positions(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        )
        if anchors:
            matches += anchors
            for (i, j), ends in pairwise(
                [(i - 1, j - 1), *anchors, (left_end, right_end)]
            ):
                gaps.append((i + 1, j + 1, *ends))
    return sorted(matches)


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[list[int]]:
    """Yield the positions in ``left`` of each run of matches that is contiguous on both sides."""
    keyed_positions = (
        ((i - n, j - n), i) for n, (i, j) in enumerate(align(left, right))
    )
    for _, run in groupby(keyed_positions, key=lambda entry: entry[0]):
        yield [position for _, position in run]
