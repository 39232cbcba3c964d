"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Hashes are 64 bits wide: every
byte value has a random weight, so that two different words collide with a
probability of about 2^-58, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def random_words(seed: int, n: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit numbers for the seed."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, n, dtype=np.uint64)


_EXACT = random_words(11, 256)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_ORDER = random_words(12, 64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; kept per process and grown on demand."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    return _power(_BASE, n), _power(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Texts:
    """Consecutive rows of a text column as one byte array; row i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole rows of about chunk_bytes; a null counts as an empty text.

    A longer text makes a chunk of its own, so memory follows the longest text, not the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(bounds, bounds[at] + chunk_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, raw[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


@dataclass
class Words:
    """Words of a chunk: hash, byte start and end, and where each text's words begin (bounds)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """Row number, within the chunk, of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: Texts, fold_case: bool = True) -> Words:
    """Find and hash the words of every text; fold_case treats A-Z as a-z."""
    data, n = texts.data, len(texts.data)
    filled = np.zeros(n + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=filled[:n])
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.bounds] = True
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = filled[:-1]
    starts = np.flatnonzero(filled & (~before | edge))
    ends = np.flatnonzero(before & (~filled | edge))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def shingles(found: Words, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each text, and where each text's shingles begin.

    A text with fewer words gives its whole sequence as one shingle if whole_if_short, else none.
    """
    counts = np.diff(found.bounds)
    n = len(found.hashes)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(min(size, n)):
        total[: n - j] += found.hashes[j:] * _ORDER[j]
    room = np.maximum(counts - size + 1, 0)
    begin = np.repeat(found.bounds[:-1], room)
    first = np.concatenate([[0], np.cumsum(room)])
    picked = total[begin + (np.arange(first[-1]) - np.repeat(first[:-1], room))]
    if not whole_if_short:
        return mix(picked), first
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short) == 0:
        return mix(picked), first
    single = np.array(
        [(found.hashes[a:b] * _ORDER[: b - a]).sum(dtype=np.uint64) + _ORDER[63 - (b - a)]
         for a, b in zip(found.bounds[short], found.bounds[short + 1])], dtype=np.uint64)
    merged = np.insert(picked, first[short], single)
    room[short] = 1
    return mix(merged), np.concatenate([[0], np.cumsum(room)])
