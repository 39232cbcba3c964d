"""Removal of repeated passages against a scan of all byte windows. The texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from retailstar.llm.repeats import remove_repeats
from retailstar.llm.suffixes import maximal_repeats


def brute_force(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = [True] * length
            seen.add(data[p : p + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9)))
    passages = [" ".join(word() for _ in range(rng.choice([15, 22, 60]))) for _ in range(6)]
    rows = []
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(40) :] if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randrange(30)))
                 for _ in range(rng.randrange(1, 5))]
        rows.append(" ".join(parts))
    rows += [None, "", "x" * 500, "x" * 100, "x" * 99, "ab" * 300, rows[3], rows[3], rows[4] + "!", "\x00" * 130 + "a"]
    rng.shuffle(rows)
    return [(3 * i - 50, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("seed, crowd", [(1, 100_000), (2, 3), (3, 0)])
def test_equals_brute_force(spark, seed, crowd):
    rows = made_up_rows(seed)
    cut = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), crowd=crowd)
    found = {r.doc_id: tuple(r.repeats) for r in cut.collect()}
    assert found == brute_force(rows, 100)


def test_text_and_other_columns(spark):
    passage = "".join(map(chr, range(0xC0, 0xFC)))
    rows = [(1, "k", passage + " one"), (2, None, "two " + passage), (2, None, "two " + passage), (None, "z", passage), (4, "w", None)]
    cut = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, spans string, text string"))
    assert cut.columns == ["doc_id", "spans", "text", "repeats"]
    assert sorted((r.doc_id or 0, r.spans, r.text) for r in cut.collect() if r.spans) == [
        (0, "z", passage), (1, "k", passage + " one"), (4, "w", None)]
    assert [r.text for r in cut.where("doc_id = 2").collect()] == ["two ", "two "]
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_maximal_repeats_lists_every_place():
    strings = [b"one two three four", b"zone two three", b"three"]
    bounds = np.cumsum([0, *map(len, strings)])
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    found = {bytes(data[p[0] : p[0] + size]): sorted(p.tolist()) for size, p in maximal_repeats(data, bounds, 5)}
    assert found == {b"one two three": [0, 19], b"three": [8, 27, 32]}
