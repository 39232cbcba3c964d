"""Cut texts into overlapping pieces so that equal passages always fall into pieces of the same key.

Every window of `length` bytes is assigned to its lowest-hashed run of SEED bytes (the leftmost
one on a tie). Consecutive windows with the same lowest run form one piece. Equal windows have
equal lowest runs, so all occurrences of a passage of `length` bytes meet under that run's hash,
and each window belongs to exactly one piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from retailstar.llm.words import Texts, mix, powers, random_words

SEED = 32
_WEIGHTS = random_words(31, 256)
_PLACE = np.uint64((1 << 28) - 1)


@dataclass
class Pieces:
    """keys: hash of the lowest run; prints: hash of the piece; starts, ends: bytes of the chunk; owner: its row."""

    keys: np.ndarray
    prints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def _lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def pieces(texts: Texts, length: int) -> Pieces:
    """The pieces of every text of the chunk; texts shorter than `length` bytes have none."""
    data, sizes = texts.data, np.diff(texts.bounds)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return Pieces(empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty)
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_WEIGHTS[data] * power, out=sums[1:])
    hashes = mix((sums[SEED:] - sums[:-SEED]) * inverse[: len(data) - SEED + 1])
    placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    lowest = _lowest_within(placed, length - SEED + 1)
    inside = np.maximum(sizes - length + 1, 0)
    valid = np.repeat(np.tile([True, False], len(sizes)), np.stack([inside, sizes - inside], axis=1).ravel())[: len(lowest)]
    changed = np.ones(len(lowest) + 1, dtype=bool)
    changed[1:-1] = lowest[1:] != lowest[:-1]
    before = np.concatenate([[False], valid])
    after = np.concatenate([valid, [False]])
    starts = np.flatnonzero(after & (changed | ~before))
    ends = np.flatnonzero(before & (changed | ~after)) - 1 + length
    keys = hashes[(lowest[starts] & _PLACE).astype(np.int64)]
    prints = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Pieces(keys, prints, starts, ends, np.searchsorted(texts.bounds, starts, side="right") - 1)
