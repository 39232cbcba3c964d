"""Find license notices inside documents: MinHash over overlapping windows, then exact containment.

Windows of several lengths slide over the runs of five words of a text. A window that holds a notice
shares at least a quarter of its runs with it, so that one of 32 minima agrees with a probability of
1 - 0.75^32 = 0.9999. Notices found in this way are verified by the exact share of their runs that
the text holds there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailstar.llm.license_notices import NOTICES
from retailstar.llm.words import Texts, random_words, shingles, text_chunks, words

SHINGLE = 5
#: One-row bands: each minimum is looked up by itself.
MINIMA = 32
_FACTORS = random_words(71, MINIMA) | np.uint64(1)
_SHIFTS = random_words(72, MINIMA)
_FILTER_BITS = 20
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128][[not chr(b).isalnum() for b in range(128)]] = 32


class NoticeIndex:
    """The notices' runs of words and, for each window length, their minima."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.runs: list[np.ndarray] = []
        entries: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for number, (_, text) in enumerate(notices):
            chunk = next(text_chunks(pa.array([text])))
            all_runs = shingles(words(Texts(0, _LETTERS[chunk.data], chunk.bounds)), SHINGLE)[0]
            runs = np.unique(all_runs)
            self.runs.append(runs)
            # Three blocks of half the notice's length, rounded up to a power of two, hold it wherever it begins.
            level = max(1, (len(all_runs) - 1).bit_length() - 1)
            for i in range(MINIMA):
                entries[level].append((i, int((runs * _FACTORS[i] + _SHIFTS[i]).min()), number))
        self.levels = {}
        for level, found in entries.items():
            values = np.array([v for _, v, _ in found], dtype=np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
            maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
            notices_of = defaultdict(set)
            for i, value, number in found:
                notices_of[i, value].add(number)
            self.levels[level] = (maybe, notices_of)

    def candidates(self, runs: np.ndarray) -> set[tuple[int, int, int]]:
        """(first run, end, notice) of windows that share a minimum with a notice."""
        found = set()
        top = max(self.levels)
        padded = np.append(runs, np.zeros(-len(runs) % (1 << top), np.uint64))
        for i in range(MINIMA):
            lowest = padded * _FACTORS[i] + _SHIFTS[i]
            lowest[len(runs) :] = np.iinfo(np.uint64).max
            for level in range(1, top + 1):
                lowest = lowest.reshape(-1, 2).min(axis=1)
                if level not in self.levels:
                    continue
                maybe, notices_of = self.levels[level]
                window = lowest.copy()
                for shift in (1, 2):
                    window[:-shift] = np.minimum(window[:-shift], lowest[shift:])
                for at in np.flatnonzero(maybe[window >> np.uint64(64 - _FILTER_BITS)]).tolist():
                    for number in notices_of.get((i, int(window[at])), ()):
                        found.add((at << level, min((at + 3) << level, len(runs)), number))
        return found


def license_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """License notices in every whole text: doc_id, license, start and size in bytes, containment.

    A notice is found where a text holds at least `containment` of its runs of five words; case and
    punctuation do not matter. Where notices overlap, the one with the most runs in the text counts,
    on a tie the one with the highest containment. Null texts and texts of fewer than five words have none. Repeated rows
    are searched one by one.
    """
    index = NoticeIndex(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for chunk in text_chunks(batch.column("text")):
                found = words(Texts(0, _LETTERS[chunk.data], chunk.bounds))
                runs, bounds = shingles(found, SHINGLE, whole_if_short=False)
                matches = defaultdict(set)
                for first, end, number in index.candidates(runs):
                    held = first + np.flatnonzero(np.isin(runs[first:end], index.runs[number]))
                    owner = np.searchsorted(bounds, held, side="right") - 1
                    for doc in np.unique(owner).tolist():
                        at = held[owner == doc]
                        shared = len(np.unique(runs[at]))
                        share = shared / len(index.runs[number])
                        if share >= containment:
                            word = found.bounds[doc] + at[[0, -1]] - bounds[doc]
                            begin, stop = found.starts[word[0]], found.ends[word[1] + SHINGLE - 1]
                            matches[doc].add((-shared, -share, int(begin - stop), int(begin - chunk.bounds[doc]), number))
                for doc, spans in sorted(matches.items()):
                    taken: list[tuple[int, int]] = []
                    for _, share, size, start, number in sorted(spans):
                        if all(start - size <= a or start >= b for a, b in taken):
                            taken.append((start, start - size))
                            rows.append((ids[chunk.first + doc], index.names[number], start, -size, -share))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "start", "size", "containment"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, license string, start int, size int, containment double")
