"""Near duplicates against a brute-force comparison of all pairs. The texts are made up for the tests."""

import random
import re

import pytest

from retailstar.llm.near_duplicates import near_duplicates


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[j : j + size]) for j in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(runs)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 9, 40, 150]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "One", "ONE ", "a b", "É", "é", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(7 * i - 20, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("seed, size, block", [(1, 4, 2000), (2, 5, 3), (3, 4, 2)])
def test_equals_brute_force(spark, seed, size, block):
    rows = made_up_rows(seed)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size, 80, block)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == brute_force(rows, size, 80)


def test_links_that_only_pass_through_others(spark):
    """Each text shares enough with its neighbours alone, so the smallest id reaches the last one in many steps."""
    words = [f"v{i}" for i in range(300)]
    rows = [(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 80, 5)
    assert {r.component_id for r in found.collect()} == {0}


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, component_id string, band int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (2, "a b c d e f", None, None),
            (None, "a b c d e f", "x", 2), (None, None, None, None), (3, None, "x", 1)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
