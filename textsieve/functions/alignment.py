"""Where two versions of a text differ, word by word."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

Change = tuple[int, list[str], list[str]]
# Where no single word is unique, runs of so many words are looked at.
RUN = 8


def common_anchors(old: list[str], new: list[str], size: int = 1) -> list[tuple[int, int]]:
    """Places of runs of ``size`` words that occur once on each side, as many as stand in the same order on both."""
    old, new = (list(zip(*(words[at:] for at in range(size)))) for words in (old, new))
    counts_old, counts_new = Counter(old), Counter(new)
    places = {word: j for j, word in enumerate(new) if counts_new[word] == 1}
    pairs = [(i, places[word]) for i, word in enumerate(old) if counts_old[word] == 1 and word in places]
    # The longest ascending run of places: for each length, the pair that ends it earliest, and the pair before each.
    ends, last, before = [], [], []
    for at, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        before.append(last[length - 1] if length else None)
        ends[length:length + 1], last[length:length + 1] = [j], [at]
    chain, at = [], last[-1] if last else None
    while at is not None:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def changed_places(old: list[str], new: list[str]) -> list[Change]:
    """What turns ``old`` into ``new``: (words before the place, words removed, words inserted), in order.

    Words that occur once in both texts hold them together; between two of
    them the search starts anew, where more words are unique.  At least one
    unchanged word stands between neighbouring changes.
    """
    changes, open_parts = [], [(0, len(old), 0, len(new))]
    while open_parts:
        i, k, j, m = open_parts.pop()
        while i < k and j < m and old[i] == new[j]:
            i, j = i + 1, j + 1
        while i < k and j < m and old[k - 1] == new[m - 1]:
            k, m = k - 1, m - 1
        parts = old[i:k], new[j:m]
        anchors = common_anchors(*parts) or common_anchors(*parts, RUN)
        if anchors:
            edges = [(-1, -1), *anchors, (k - i, m - j)]
            open_parts += [(i + a + 1, i + c, j + b + 1, j + d) for (a, b), (c, d) in zip(edges, edges[1:])]
        elif i < k or j < m:
            changes.append((i, *parts))
    return sorted(changes, key=lambda change: change[0])
