"""Maximal repeats of a set of strings, from an enhanced suffix array.

The sorted suffixes and the lengths of the prefixes that neighbours share form a tree of
intervals: all suffixes of an interval begin with the same string. A scan with a stack visits
the intervals. One whose suffixes are preceded by different bytes is a maximal repeat, which
cannot be extended to the left, and it names all places where that string occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from retailstar.llm.words import mix, powers, random_words

_WEIGHTS = random_words(41, 256)


def _repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The starts whose next `length` bytes occur at another start too; others begin no repeat."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_WEIGHTS[data] * power[:-1], out=sums[1:])
    hashes = mix((sums[starts + length] - sums[starts]) * inverse[starts])
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    kept = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return starts[np.sort(order[kept])]


def _intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every interval of two or more neighbours; shared: what each has in common with the next."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared.tolist(), 0], start=1):
        begin = i - 1
        while stack and stack[-1][0] > depth:
            top, begin = stack.pop()
            yield top, begin, i - 1
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, begin))


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(size, positions) of every maximal repeat of at least `length` bytes.

    String i is data[bounds[i]:bounds[i + 1]], UTF-8. What precedes a string is unknown and counts
    as different from everything. Work memory is the length of the longest string for each suffix
    that begins a repeat.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - length + 1, 0)
    if counts.sum() < 2:
        return
    starts = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    starts = _repeated_starts(data, starts, length)
    if not len(starts):
        return
    owner = np.searchsorted(bounds, starts, side="right") - 1
    left = bounds[owner + 1] - starts
    width = int(left.max())
    # Bytes are raised by one, which UTF-8 leaves room for, so that 0 can only mean "past the end".
    raised = np.concatenate([data + np.uint8(1), np.zeros(width, np.uint8)])
    suffixes = raised[starts[:, None] + np.arange(width)]
    suffixes[np.arange(width) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    starts, left, owner, suffixes = starts[order], left[order], owner[order], suffixes[order]
    differs = suffixes[1:] != suffixes[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), np.minimum(left[1:], left[:-1]))
    before = np.where(starts == bounds[owner], -1, data[starts - 1].astype(np.int64))

    cuts = np.concatenate([[0], np.flatnonzero(shared < length) + 1, [len(starts)]])
    lowest, highest = np.minimum.reduceat(before, cuts[:-1]), np.maximum.reduceat(before, cuts[:-1])
    extends = (lowest == highest) & (lowest >= 0)
    for i in np.flatnonzero(~extends & (np.diff(cuts) > 1)):
        a, b = cuts[i], cuts[i + 1]
        for depth, first, last in _intervals(shared[a : b - 1]):
            seen = before[a + first : a + last + 1]
            if seen.min() < 0 or seen.min() != seen.max():
                yield depth, starts[a + first : a + last + 1]
