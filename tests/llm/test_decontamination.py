"""Benchmark items hidden in made-up documents, with and without edits."""

import random

import pytest

from retailstar.llm.decontamination import contaminations, lowest_distance


def edit_distance_to_part(wanted, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(wanted, start=1):
        before, row = row, [i]
        for j, b in enumerate(text, start=1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(200):
        wanted, text = (bytes(rng.choices(b"abc", k=rng.randrange(1, n))) for n in (30, 60))
        bits = {}
        for at, byte in enumerate(wanted):
            bits[byte] = bits.get(byte, 0) | 1 << at
        assert lowest_distance(bits, len(wanted), text) == edit_distance_to_part(wanted, text)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], ["z"], [chars[at], "q"]])
    return "".join(chars)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_finds_edited_items_and_nothing_else(spark, block_bytes):
    rng = random.Random(7)
    items = [(i, sentence(rng, rng.choice([20, 40, 80]))) for i in range(30)]
    docs, expected = [], set()
    for doc in range(300):
        text = sentence(rng, rng.randrange(5, 200))
        if doc % 2:
            item, wanted = items[doc % 30]
            copy = edited(rng, wanted, int(len(wanted) * rng.choice([0, 0.02, 0.05])))
            text = f"{text}\n{copy.upper() if doc % 3 else copy} {sentence(rng, 9)}"
            expected.add((doc, item))
        docs.append((doc, text))
    found = contaminations(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes)
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= expected
    assert len(pairs) >= 0.98 * len(expected)


def spread(rng, text, edits):
    """The text with exactly so many bytes replaced, as far from each other as possible."""
    chars = list(text)
    for i in range(edits):
        chars[(2 * i + 1) * len(chars) // (2 * edits)] = rng.choice("XYZ")
    return "".join(chars)


def test_misses_no_item_at_the_full_tolerance(spark):
    rng = random.Random(17)
    items = [(i, sentence(rng, 30)[: 46 + i // 2].strip()) for i in range(150)]
    docs = []
    for i, wanted in items:
        for doc, copy in enumerate([wanted, spread(rng, wanted, len(wanted) // 10), edited(rng, wanted, len(wanted) // 20)]):
            docs.append((3 * i + doc, f"{sentence(rng, rng.randrange(9))} {copy} {sentence(rng, rng.randrange(9))}"))
    found = contaminations(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    distances = {(r.doc_id, r.item_id): r.distance for r in found.collect()}
    assert distances == {
        (doc, doc // 3): edit_distance_to_part(items[doc // 3][1], text.lower()) for doc, text in docs}


def test_finds_items_of_a_few_words(spark):
    items = [(1, "What is 2+2?"), (2, "Paris"), (3, "Who wrote Hamlet in 1600?"), (4, " \n"), (5, "東京")]
    docs = [(1, "Q: what is\n2+2? A: 4"), (2, "(Paris)"), (3, "comparison parisian"), (4, "who wrote hamlot in 1600"), (5, "は東京です"), (6, "what is 3+3?")]
    found = contaminations(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == {(1, 1, 0), (2, 2, 0), (4, 3, 2), (5, 5, 0)}


def test_odd_tables(spark):
    item = sentence(random.Random(1), 30)
    docs = spark.createDataFrame([(1, item, 5), (1, item, 5), (2, None, 1), (3, "", 2), (None, item, 0)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (None, item)], "item_id bigint, text string")
    rows = contaminations(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id or 0, r.distance) for r in rows) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 0, 0), (1, 1, 0), (1, 1, 0)]
    assert contaminations(docs, items.limit(0)).count() == 0
    assert contaminations(docs.limit(0), items).count() == 0
