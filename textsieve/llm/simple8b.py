"""Simple-8b coding: as many whole numbers in each 64-bit word as their size allows.

The top four bits of a word, its selector, say how many numbers it holds and
how wide they are.  Selector 0 is an escape: two such words in a row hold the
upper and the lower half of one number that no other selector has room for.
"""

from __future__ import annotations

import numpy as np

#: How many numbers a word holds, and how many bits each has, by selector.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 240])
WIDTHS = np.array([64, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
ESCAPE, HALF = 0, np.uint64(32)
#: The densest selector with room for each small number.
SMALL = np.searchsorted(-WIDTHS, [-int(x).bit_length() for x in range(1 << 16)], side="right").astype(np.uint8) - np.uint8(1)


def densest_selectors(numbers: np.ndarray) -> np.ndarray:
    """For each number, the selector of the narrowest width that holds it."""
    if not len(numbers) or numbers.max() < len(SMALL):
        return SMALL[numbers]
    limits = np.array([1 << int(w) for w in WIDTHS[:0:-1]], dtype=np.uint64)
    return (len(COUNTS) - 1 - np.searchsorted(limits, numbers, side="right")).astype(np.uint8)


def pack(numbers: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of unsigned ``numbers``, and the first word of each block.

    Blocks follow one another and share no word, so each can be read alone.
    ``block_sizes`` are at least 1 and add up to the numbers.
    """
    numbers, total = numbers.astype(np.uint64, copy=False), len(numbers)
    ends = np.cumsum(block_sizes)
    room = np.minimum(np.repeat(ends, block_sizes) - np.arange(total), 255).astype(np.uint8)
    narrowest = densest_selectors(numbers)
    chosen, least, covered = np.minimum(narrowest, 1), narrowest.copy(), 1
    for selector in range(2, len(COUNTS)):
        # ``least`` becomes the minimum over as many numbers as this selector holds.
        count = int(COUNTS[selector])
        while covered < count:
            step = min(covered, count - covered)
            least[:max(0, total - step)] = np.minimum(least[:max(0, total - step)], least[step:])
            covered += step
        chosen[(least >= selector) & (room >= count)] = selector
    steps, starts, at = COUNTS.astype(np.uint8)[chosen].tobytes(), [], 0
    while at < total:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    selectors = chosen[starts]
    places = np.arange(len(starts)) + np.cumsum(selectors == ESCAPE) - (selectors == ESCAPE)
    words = np.zeros(len(starts) + int((selectors == ESCAPE).sum()), dtype=np.uint64)
    for selector in np.unique(selectors).tolist():
        here = selectors == selector
        if selector == ESCAPE:
            wide = numbers[starts[here]]
            words[places[here]], words[places[here] + 1] = wide >> HALF, wide & np.uint64(0xFFFFFFFF)
            continue
        held = np.arange(COUNTS[selector])
        parts = numbers[starts[here][:, None] + held] << (held * WIDTHS[selector]).astype(np.uint64)
        words[places[here]] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(selector << 60)
    return words, places[np.searchsorted(starts, ends - block_sizes)] if total else np.empty(0, dtype=np.int64)


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers in ``words``, which may be those of any whole blocks in a row."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selectors]
    halves = np.flatnonzero(selectors == ESCAPE)
    counts[halves[1::2]] = 0
    firsts = np.cumsum(counts) - counts
    numbers = np.zeros(int(counts.sum()), dtype=np.uint64)
    numbers[firsts[halves[::2]]] = words[halves[::2]] << HALF | words[halves[1::2]]
    for selector in np.unique(selectors).tolist():
        if selector == ESCAPE or WIDTHS[selector] == 0:
            continue
        here, held = selectors == selector, np.arange(COUNTS[selector])
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        numbers[firsts[here][:, None] + held] = words[here][:, None] >> (held * WIDTHS[selector]).astype(np.uint64) & mask
    return numbers
