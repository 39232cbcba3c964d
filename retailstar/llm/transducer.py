"""Sorted vocabularies as minimal acyclic transducers that give every term its place in the order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile

import numpy as np


@dataclass
class Transducer:
    """States and edges of an acyclic automaton; terms with equal endings share states.

    An edge puts out how many terms leave its state before it, so that the outputs on a term's way
    add up to the number of terms that sort before it. The last state is the first one of every way.
    """

    edges: np.ndarray  # state * 256 + letter, ascending
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct, not empty terms in ascending order."""
        known: dict[tuple, int] = {}  # a finished state by its content: final, letters, targets
        below: list[int] = []  # how many terms end at or after each finished state
        way = [[False, [], []]]  # the unfinished states of the last term
        last = b""

        def finish(length: int) -> None:
            while len(way) > length:
                final, letters, targets = way.pop()
                content = (final, tuple(letters), tuple(targets))
                state = known.setdefault(content, len(known))
                if state == len(below):
                    below.append(final + sum(below[t] for t in targets))
                if way:
                    way[-1][2].append(state)

        for term in terms:
            shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, term)))
            finish(shared + 1)
            for letter in term[shared:]:
                way[-1][1].append(letter)
                way.append([False, [], []])
            way[-1][0] = True
            last = term
        finish(0)
        edges, ends, outputs = [], [], []
        for state, (final, letters, targets) in enumerate(known):
            before = int(final)
            for letter, target in zip(letters, targets):
                edges.append(state * 256 + letter)
                ends.append(target)
                outputs.append(before)
                before += below[target]
        return cls(np.array(edges, dtype=np.int64), np.array(ends, dtype=np.int32), np.array(outputs, dtype=np.int32),
                   np.array([content[0] for content in known]))

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place (from 0) of every word data[start:end] among the terms, -1 for other words.

        All words advance together, a letter at a time, until they end or leave the vocabulary.
        """
        place = np.full(len(starts), -1, dtype=np.int64)
        word = np.flatnonzero(ends > starts) if len(self.edges) else np.zeros(0, dtype=np.int64)
        at, state = starts[word], np.full(len(word), len(self.final) - 1)
        passed = np.zeros(len(word), dtype=np.int64)
        while len(word):
            wanted = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted
            word, edge, at = word[known], edge[known], at[known] + 1
            state, passed = self.targets[edge].astype(np.int64), passed[known] + self.outputs[edge]
            over = at == ends[word]
            found = over & self.final[state]
            place[word[found]] = passed[found]
            word, at, state, passed = word[~over], at[~over], state[~over], passed[~over]
        return place
