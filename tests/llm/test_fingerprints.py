"""Fingerprints and their groups against brute force. The texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from retailstar.llm.fingerprints import connect, covering_masks, fingerprint, similar_fingerprints


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + size] for i in range(len(words) - size + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64(" ".join(run).encode(), 42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """prints: id -> fingerprint. The smallest id that each one reaches."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_few_bits(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() > 20
    for bits in itertools.combinations(range(64), radius):
        assert (masks & np.uint64(sum(1 << b for b in bits)) == 0).any()


def test_masks_for_four_bits():
    masks, rng = covering_masks(4), random.Random(1)
    for _ in range(20000):
        assert (masks & np.uint64(sum(1 << b for b in rng.sample(range(64), 4))) == 0).any()


def test_links_join_what_small_steps_join():
    rng = random.Random(2)
    members = {rng.getrandbits(64) & 0xFFF for _ in range(60)} | {rng.getrandbits(64) for _ in range(20)}
    values = np.array(sorted(members), dtype=np.uint64)
    a, b = connect(values, 2)
    assert len(a) < len(values)
    linked = groups({int(v): int(v) for v in values}, 2)
    root = {int(v): int(v) for v in values}
    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 2
        root = {v: root[x] if r == root[y] else r for v, r in root.items()}
    assert len(set(root.values())) == len(set(linked.values()))


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"W{i}" for i in range(500)] + ["é", "ж", "𝄞"]
    texts = [None, "", " \n\x0b", "one", "ONE two", "one two three", "a b c d", "A b\tc  d", "x\xa0y z"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 60, 400]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(5 * i - 30, text) for i, text in enumerate(texts)]
    prints = {i: slow_fingerprint(text, 4) for i, text in rows}
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", low) for i, low in groups(prints, 4).items()}
    assert len({r.component_id for r in found}) < len({r.fingerprint for r in found}) < len(rows)


def test_long_text():
    text = " ".join(f"w{i % 977}" for i in range(200_000))
    assert fingerprint(text.encode(), 4) == slow_fingerprint(text, 4)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, fingerprint string, `key` int"
    assert similar_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, "a b c d e", "x", 1), (4, "a b c d e", "x", 1), (None, "a b c d e", None, None), (7, None, None, 2), (None, None, None, None)]
    found = similar_fingerprints(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 4), (0, 7), (4, 4), (4, 4), (7, 7)]
