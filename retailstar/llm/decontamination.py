"""Find benchmark items that documents contain, also with a few edits, without missing any.

An item with room for k edits is cut into k + 1 pieces. k edits cannot touch all of them, so a copy
holds at least one piece unchanged. By the same argument, if neighbouring pieces are joined into
groups, some group of m pieces has fewer than m edits. Pieces are looked up at every byte of the
documents; the groups around a hit, a small one and then a larger one, weed out nearly all chance
hits before the exact edit distance of the whole item is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailstar.llm.words import text_chunks

#: Bytes of a piece that are looked up, and of a group that are compared: what a machine word holds.
KEY_BYTES = 8
GROUP_BYTES = 64
#: Bytes of text looked up at once, and hits compared at once, to stay in the processor's cache.
STRETCH = 1 << 16
HITS = 1 << 15
#: Bytes of item text that are searched for in one pass over the documents, and held by every task.
BLOCK_BYTES = 4 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SHIFT = np.uint64(42)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
#: Bytes of ASCII words and numbers.
_WORDLY = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


def lowest_distance(pattern: dict[int, int], size: int, text: bytes) -> int:
    """Smallest edit distance between a string of `size` bytes and any part of the text.

    pattern: for each byte value the positions where the string has it, as bits. One column of the
    edit table is held as the bits where it rises and falls.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, score, best = full, 0, size, size
    for byte in text:
        equal = pattern.get(byte, 0)
        carried = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(carried | rises)), rises & carried
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        either = equal | falls
        rises, falls = down | (full & ~(either | up)), up & either
    return best


class Groups:
    """Strings of up to GROUP_BYTES bytes, each with the edits it may have."""

    def __init__(self, strings: list[bytes], edits: list[int]):
        self.sizes = np.array([len(s) for s in strings], dtype=np.int64)
        self.edits = np.array(edits, dtype=np.int64)
        # Bytes that agree in their lowest five bits count as equal: distances can only come out smaller.
        data = np.frombuffer(b"".join(strings), dtype=np.uint8) & 31
        begins = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(data)) - np.repeat(begins, self.sizes)
        self.masks = np.zeros(len(strings) * 32, dtype=np.uint64)
        np.bitwise_or.at(self.masks, np.repeat(np.arange(len(strings)) * 32, self.sizes) + data, np.uint64(1) << place.astype(np.uint64))

    def near(self, groups: np.ndarray, text: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Whether each group may stand in the text around its place; lowest_distance for many strings at once."""
        edits, sizes = self.edits[groups], self.sizes[groups]
        at, row, top = begins - edits, groups * 32, (sizes - 1).astype(np.uint64)
        one = np.uint64(1)
        rises, falls = np.full(len(groups), ~np.uint64(0)), np.zeros(len(groups), np.uint64)
        score, best = sizes.copy(), sizes.copy()
        for column in range(int((sizes + 2 * edits).max(initial=0))):
            equal = self.masks[row + (text[at + column] & 31)]
            carried = (((equal & rises) + rises) ^ rises) | equal
            up, down = falls | ~(carried | rises), rises & carried
            score += ((up >> top) & one).view(np.int64)
            score -= ((down >> top) & one).view(np.int64)
            np.minimum(best, score, out=best)
            up, down = up << one, down << one
            either = equal | falls
            rises, falls = down | ~(either | up), up & either
        return best <= edits


def _even(begin: int, end: int, parts: int) -> list[tuple[int, int]]:
    """Cut a range into parts whose lengths differ by one at most."""
    cuts = [begin + (end - begin) * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


class ItemIndex:
    """Pieces of a bounded block of items, with the groups they belong to."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float):
        self.ids = [i for i, _ in items]
        self.texts = [_PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes() for _, text in items]
        self.limits = [int(len(text) * tolerance) for text in self.texts]
        self._patterns: dict[int, dict[int, int]] = {}
        groups: tuple[list[bytes], list[bytes]] = ([], [])
        edits: tuple[list[int], list[int]] = ([], [])
        pieces = []
        for item, (text, limit) in enumerate(zip(self.texts, self.limits)):
            cuts = _even(0, len(text), limit + 1)
            most = max(1, GROUP_BYTES // -(-len(text) // len(cuts)))
            for large in _even(0, len(cuts), -(-len(cuts) // most)):
                for small in _even(*large, max(1, (large[1] - large[0]) // 2)):
                    for begin, end in cuts[slice(*small)]:
                        width = min(KEY_BYTES, end - begin)
                        pieces.append((width, int.from_bytes(text[begin : begin + width], "little"), item, begin,
                                       len(groups[0]), begin - cuts[small[0]][0], len(groups[1]), begin - cuts[large[0]][0]))
                    groups[0].append(text[cuts[small[0]][0] : cuts[small[1] - 1][1]][:GROUP_BYTES])
                    edits[0].append(small[1] - small[0] - 1)
                groups[1].append(text[cuts[large[0]][0] : cuts[large[1] - 1][1]][:GROUP_BYTES])
                edits[1].append(large[1] - large[0] - 1)
        self.groups = [Groups(*level) for level in zip(groups, edits)]
        self.margin = max(map(len, self.texts)) + 2 * GROUP_BYTES
        pieces.sort()
        widths, keys = (np.array([p[i] for p in pieces], dtype=np.uint64) for i in (0, 1))
        places = np.array([p[2:] for p in pieces], dtype=np.int64)
        #: Per length of the looked-up bytes: their mask, a filter, the distinct keys, where each one's places begin, the places.
        self.tables = []
        for width in np.unique(widths):
            own = widths == width
            distinct, first = np.unique(keys[own], return_index=True)
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[(distinct * _FACTOR) >> _FILTER_SHIFT] = True
            self.tables.append((np.uint64((1 << 8 * int(width)) - 1), maybe, distinct, np.append(first, own.sum()), places[own]))

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and the places where they seem to begin in the text, given as plain bytes."""
        padded = np.concatenate([np.zeros(self.margin, np.uint8), text, np.zeros(self.margin, np.uint8)])
        for begin in range(0, len(text), STRETCH):
            seen_here = np.ndarray(min(STRETCH, len(text) - begin), "<u8", padded, self.margin + begin, (1,))
            for mask, maybe, distinct, first, places in self.tables:
                seen = seen_here & mask
                at = np.flatnonzero(maybe[(seen * _FACTOR) >> _FILTER_SHIFT])
                key = np.minimum(np.searchsorted(distinct, seen[at]), len(distinct) - 1)
                same = distinct[key] == seen[at]
                at, key = at[same] + begin, key[same]
                ends = np.cumsum(first[key + 1] - first[key])
                for low in range(0, int(ends[-1]) if len(ends) else 0, HITS):
                    pair = np.arange(low, min(low + HITS, int(ends[-1])))
                    hit = np.searchsorted(ends, pair, side="right")
                    place = places[first[key[hit] + 1] - ends[hit] + pair]
                    where = at[hit]
                    for level, groups in enumerate(self.groups):
                        group, offset = place[:, 2 + 2 * level], place[:, 3 + 2 * level]
                        near = groups.near(group, padded, where - offset + self.margin)
                        place, where = place[near], where[near]
                    if len(where):
                        yield place[:, 0], where, where - place[:, 1]

    def distance(self, item: int, text: bytes, begins: list[int]) -> int | None:
        """Smallest distance of the item to the text around the places where it seems to begin, if within its limit."""
        wanted, limit = self.texts[item], self.limits[item]
        if limit == 0:
            return 0 if any(self._stands(wanted, text, begin) for begin in begins) else None
        if wanted in text:
            return 0
        if item not in self._patterns:
            bits = self._patterns[item] = {}
            for at, byte in enumerate(wanted):
                bits[byte] = bits.get(byte, 0) | 1 << at
        best, tried = len(wanted), None
        for begin in begins:
            if tried is None or begin - tried > limit // 2:
                tried = begin
                near = text[max(0, begin - 2 * limit) : max(0, begin + len(wanted) + 2 * limit)]
                best = min(best, lowest_distance(self._patterns[item], len(wanted), near))
        return best if best <= limit else None

    @staticmethod
    def _stands(wanted: bytes, text: bytes, begin: int) -> bool:
        """Whether the text has the string there, and not as a part of longer words."""
        end = begin + len(wanted)
        return (begin >= 0 and text[begin:end] == wanted
                and not (begin and text[begin - 1] in _WORDLY and wanted[0] in _WORDLY)
                and not (end < len(text) and text[end] in _WORDLY and wanted[-1] in _WORDLY))


def _search(documents: DataFrame, items: list[tuple[int, str]], tolerance: float) -> DataFrame:
    index = ItemIndex(items, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for chunk in text_chunks(batch.column("text")):
                plain = _PLAIN[chunk.data]
                begins: dict[tuple[int, int], set[int]] = {}
                for item, where, begin in index.hits(plain):
                    doc = np.searchsorted(chunk.bounds, where, side="right") - 1
                    for d, i, at in zip(doc.tolist(), item.tolist(), (begin - chunk.bounds[doc]).tolist()):
                        begins.setdefault((d, i), set()).add(at)
                for (doc, item), places in begins.items():
                    text = plain[chunk.bounds[doc] : chunk.bounds[doc + 1]].tobytes()
                    distance = index.distance(item, text, sorted(places))
                    if distance is not None:
                        rows.append((ids[chunk.first + doc], index.ids[item], len(index.texts[item]), distance))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "item_bytes", "distance"])

    return documents.mapInArrow(run, "doc_id bigint, item_id bigint, item_bytes int, distance int")


def contaminations(documents: DataFrame, benchmark: DataFrame, tolerance: float = 0.1, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark items that documents contain with at most tolerance * length edits.

    documents: doc_id, text; benchmark: item_id, text. Returns doc_id, item_id, item_bytes and
    distance, a row per document row and item. Edits are counted in bytes, in lower case (A-Z), with
    every white-space byte equal to a space.

    Items too short for a single edit must stand in the text as they are, not inside longer words.
    Null and blank items are in no document. Items are read in blocks of block_bytes, each of which
    is searched for in one pass over the documents, so that no task holds more than a block, however
    large the benchmark.
    """
    texts = documents.where("text is not null").select("doc_id", "text")
    found, block, held = [], [], 0
    filled = benchmark.where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select("item_id", "text").distinct()
    for row in filled.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= block_bytes:
            found.append(_search(texts, block, tolerance))
            block, held = [], 0
    if block or not found:
        found.append(_search(texts, block, tolerance) if block else texts.limit(0).selectExpr(
            "doc_id", "doc_id item_id", "0 item_bytes", "0 distance"))
    return reduce(DataFrame.union, found)
