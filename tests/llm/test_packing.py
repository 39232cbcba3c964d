"""Packing: exact token ids, gapless sequences, few of them. The texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailstar.llm.packing import best_fit, fewest, improve, packed_sequences

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(4)
    bits = ["a", "Bc", "12", " ", "  ", "\n", "\t", ",", "'s", "é", "ж", "𝄞", "\x1c", "　", "<|endoftext|>", "don't"]
    texts = [None, "", " "] + ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)]
    return texts + [" ".join(f"w{rng.randrange(999)}" for _ in range(n)) for n in (300, 341, 342, 2000, 9000)]


def test_pieces_rebuild_the_token_ids(spark):
    rows = list(enumerate(made_up_texts()))
    packed = packed_sequences(spark.createDataFrame(rows, "doc_id bigint, text string"), FILE, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in rows:
        ids = []
        for n, (piece, start, part) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, len(ids)) and (n == 0 or len(part) == 1024)
            ids += part
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for places in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))
        assert min(places)[0] == 0 and sum(n for _, n in places) <= 1024
    assert len(sequences) == -(-sum(r.length for r in packed) // 1024)


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"])
def test_long_white_space(spark, text):
    packed = packed_sequences(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), FILE).collect()
    assert sum(r.length for r in packed) == len(Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids) + 1


@pytest.mark.parametrize("seed", range(20))
def test_search_needs_no_more_bins(seed):
    rng = random.Random(seed)
    cuts = [sorted(rng.sample(range(1, 100), rng.randrange(1, 4))) for _ in range(40)]
    sizes = [b - a for c in cuts for a, b in zip([0, *c], [*c, 100])]
    before = best_fit(sizes, 100)
    after = improve([list(b) for b in before], sizes, 100)
    assert sorted(i for b in after for i in b) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in b) for b in after) <= 100
    assert 40 <= len(after) <= len(before)


def test_search_dissolves_a_bin():
    sizes = [60, 30, 50, 40, 10, 10]
    after = improve([[0, 1], [2, 3], [4], [5]], sizes, 100)
    assert sorted(sum(sizes[i] for i in b) for b in after) == [100, 100]


@pytest.mark.parametrize("least, most", [(200, 700), (250, 400)])
def test_search_goes_on_when_the_fullest_bins_are_full(least, most):
    rng = random.Random(least)
    sizes = [rng.randint(least, most) for _ in range(3000)]
    before = best_fit(sizes, 1024)
    after = improve([list(b) for b in before], sizes, 1024)
    assert sorted(i for b in after for i in b) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in b) for b in after) <= 1024
    lowest = fewest(sizes, 1024)
    assert len(after) - lowest < 0.6 * (len(before) - lowest)


def test_bound_counts_items_that_share_no_bin():
    assert fewest([60, 60, 60], 100) == 3
    assert fewest([60, 60, 50, 50, 50], 100) == 4
    assert fewest([60, 30, 50, 40, 10, 10], 100) == 2
    assert fewest([], 100) == 0


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, length string, `group` int"
    assert packed_sequences(spark.createDataFrame([], schema), FILE).count() == 0
    rows = packed_sequences(spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (None, None, None, None)], schema), FILE).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (1, 3), (1, 3)]
