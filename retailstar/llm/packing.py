"""Pack documents into as few token sequences of a fixed length as possible.

Only documents longer than a sequence are cut. Pieces are placed best-fit first; a local search then
exchanges pieces between underfull sequences, one for one, two for one or as a plain move, whenever
that makes the fuller one fuller. The sum of squared fills grows with each step, until the emptiest
sequences are dissolved.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.scratch import Scratch
from retailstar.llm.tokens import token_ids

SEQUENCE = 1024
END = 2
#: Pieces that one task packs together, about. Each group wastes less than a sequence.
GROUP = 50_000


def token_pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END, with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if asked for, ids of every piece of every document.

    A document is its token ids and then `end`; a null text has no other ids. The first piece of a
    longer document takes what is left over by the full ones after it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows, bodies = [], [], []
            for owner, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(text.as_py() or "", tokenizer), end).astype("<u4")
                stops = range((len(ids) - 1) % sequence + 1, len(ids) + 1, sequence)
                start = 0
                for piece, stop in enumerate(stops):
                    owners.append(owner)
                    rows.append((piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    if with_ids:
                        bodies.append(ids[start:stop])
                    start = stop
            columns = [pa.array(column, t) for column, t in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            columns.insert(0, batch.column("doc_id").take(pa.array(owners, pa.int64())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(bodies, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Place items, largest first, each into the fullest bin that still has room for it."""
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    free = 0  # bit r is set if a bin with room r exists
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = by_room[left].pop()
            if not by_room[left]:
                free &= ~(1 << left)
        else:
            left, target = room, len(bins)
            bins.append([])
        bins[target].append(item)
        left -= size
        by_room[left].append(target)
        free |= 1 << left
    return bins


def fewest(sizes: list[int], room: int) -> int:
    """A number of bins that no packing can go below.

    Items of more than half a bin need one each. For every least size, the smaller items from that
    size on can use only the room that is left beside large ones that leave as much.
    """
    number = np.bincount(np.array(sizes, dtype=np.int64), minlength=room + 1)
    counts, sums = np.cumsum(number), np.cumsum(number * np.arange(room + 1))
    least, half = np.arange(room // 2 + 1), room // 2
    beside = (counts[room - least] - counts[half]) * room - (sums[room - least] - sums[half])
    small = sums[half] - np.where(least > 0, sums[least - 1], 0)
    return int(counts[-1] - counts[half] + max(0, (-(-(small - beside) // room)).max()))


def _sums(sizes: list[int]) -> tuple[set[int], set[int]]:
    """Distinct sizes, and distinct sums of two items."""
    seen: set[int] = set()
    pairs: set[int] = set()
    for size, count in Counter(sizes).items():
        pairs.update(size + other for other in seen)
        if count > 1:
            pairs.add(2 * size)
        seen.add(size)
    return seen, pairs


def _pick(items: list[int], sizes: list[int], total: int, pair: bool) -> list[int]:
    """One item of that size or, if there is none and pair is set, two that have it together."""
    seen: dict[int, int] = {}
    for item in items:
        if sizes[item] == total:
            return [item]
    for item in items if pair else []:
        if total - sizes[item] in seen:
            return [item, seen[total - sizes[item]]]
        seen[sizes[item]] = item
    return []


class _Targets:
    """Underfull bins, found by their free room and by what they could return in an exchange.

    They return nothing, one item or, for a single item, also two.
    """

    def __init__(self, bins: list[list[int]], sizes: list[int], room: int):
        self.bins, self.sizes, self.room = bins, sizes, room
        self._members: list[dict[int, tuple[set[int], set[int]]]] = [{} for _ in range(room + 1)]
        # For one and for two items brought: bins by free room and returned size, and the next such size from each on.
        self._counts = np.zeros((2, room + 1, room + 1), dtype=np.int32)
        self._next = np.full((2, room + 1, room + 1), room + 1, dtype=np.int32)
        self._changed: set[int] = set()

    def free(self, number: int) -> int:
        return self.room - sum(self.sizes[i] for i in self.bins[number])

    def add(self, number: int) -> None:
        free = self.free(number)
        if free:
            singles, pairs = _sums([self.sizes[i] for i in self.bins[number]])
            few = singles | {0}
            self._members[free][number] = (few | pairs, few)
            self._count(free, number, 1)

    def remove(self, number: int) -> None:
        free = self.free(number)
        self._count(free, number, -1)
        del self._members[free][number]

    def _count(self, free: int, number: int, change: int) -> None:
        for kind, returned in enumerate(self._members[free][number]):
            self._counts[kind, free, list(returned)] += change
        self._changed.add(free)

    def exchange(self, source: list[int]) -> tuple[int, list[int], list[int]] | None:
        """The exchange that takes most from the source, with the fullest bin that allows it.

        Returns the bin, the items to bring and the items to return. Emptier bins than the source are left alone.
        """
        for free in self._changed:
            present = np.where(self._counts[:, free] > 0, np.arange(self.room + 1), self.room + 1)
            self._next[:, free] = np.minimum.accumulate(present[:, ::-1], axis=1)[:, ::-1]
        self._changed.clear()
        rooms = np.arange(1, self.room - sum(self.sizes[i] for i in source) + 1)
        best = (0, 0, 0, 0)
        for kind, sums in enumerate(_sums([self.sizes[i] for i in source])):
            if sums:
                brought = np.array(sorted(sums))[:, None]
                gains = brought - self._next[kind, rooms, np.maximum(brought - rooms, 0)]
                at, free = divmod(int(gains.argmax()), len(rooms))
                best = max(best, (int(gains[at, free]), -int(rooms[free]), kind, int(brought[at, 0])))
        gain, free, kind, size = best
        if not gain:
            return None
        number = next(n for n, returned in self._members[-free].items() if size - gain in returned[kind])
        return number, _pick(source, self.sizes, size, kind == 1), _pick(self.bins[number], self.sizes, size - gain, kind == 0)


def improve(bins: list[list[int]], sizes: list[int], room: int) -> list[list[int]]:
    """Dissolve underfull bins by local search, the emptiest first; full bins stay as they are."""
    targets = _Targets(bins, sizes, room)
    open_ = [(room - free, number) for number in range(len(bins)) if (free := targets.free(number))]
    surplus = len(open_) - fewest([sizes[i] for _, number in open_ for i in bins[number]], room)
    if surplus > 0:
        for _, number in open_:
            targets.add(number)
    heapq.heapify(open_)
    tried = set()
    while open_ and surplus > 0:
        fill, number = heapq.heappop(open_)
        if number in tried or fill != room - targets.free(number) or fill == room:
            continue
        tried.add(number)
        targets.remove(number)
        source = bins[number]
        while source and (step := targets.exchange(source)):
            target, bring, back = step
            targets.remove(target)
            source[:] = [i for i in source if i not in bring] + back
            bins[target][:] = [i for i in bins[target] if i not in back] + bring
            targets.add(target)
            heapq.heappush(open_, (room - targets.free(target), target))
        if source:
            targets.add(number)
        else:
            surplus -= 1
    return [b for b in bins if b]


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any other columns).

    Pieces are dealt into groups of about `group` by hash, so that the work of a task does not grow
    with the corpus. Offsets in a sequence have no gaps.
    """
    groups = pieces.count() // group + 1

    def run(table: pa.Table) -> pa.Table:
        number = table.column("group")[0].as_py()
        lengths = table.column("length").to_numpy()
        full = np.flatnonzero(lengths == sequence)
        rest = np.flatnonzero(lengths < sequence)
        sizes = lengths[rest].tolist()
        bins = improve(best_fit(sizes, sequence), sizes, sequence)
        target, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        target[full] = np.arange(len(full))
        for i, items in enumerate(bins, start=len(full)):
            rows = rest[items]
            target[rows] = i
            offset[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        return (table.drop_columns("group").append_column("sequence_id", pa.array(target + (number << 32)))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents: doc_id, piece, start, length, ids_crc32, [ids,] sequence_id, offset.

    tokenizer: path of a byte-level BPE tokenizer file that every executor can read. Ordering a
    sequence's rows by offset and joining their ids gives the sequence. Null or empty texts are one
    end token; repeated rows and rows without a doc_id are packed like any other.
    """
    pieces = token_pieces(documents, tokenizer, with_ids=with_ids)
    return pack(Scratch(documents.sparkSession, "packing").store(pieces, "pieces"))
