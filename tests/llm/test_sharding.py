"""Shards of made-up documents: sizes, slots, and how much a filter can skip."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm.sharding import hilbert_position, shard_documents

DOCS = "doc_id bigint, text string, lang string, length bigint, shard string"


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    place = hilbert_position(points, bits)
    assert sorted(place) == list(range(len(points)))
    assert set(np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("n", [0, 5, 16, 1003])
def test_shards_are_even_and_gapless(spark, n):
    rng = random.Random(n)
    rows = [(i if i % 50 else None, rng.choice([None, "", "é", "same text"]), rng.choice(["en", None, "fr"]), rng.choice([None, 3, 900]), "x") for i in range(n)]
    found = shard_documents(spark.createDataFrame(rows, DOCS), ["lang", "length"]).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_filters_skip_most_shards(spark):
    rng = random.Random(1)
    rows = [(i, "t", rng.choice(["de", "en", "es", "fr"]), rng.randrange(10**6), None) for i in range(4000)]
    shards = shard_documents(spark.createDataFrame(rows, DOCS), ["lang", "length"]).groupBy("shard").agg(
        F.min("lang").alias("a"), F.max("lang").alias("b"), F.min("length").alias("c"), F.max("length").alias("d")).collect()
    assert sum(r.a <= "en" <= r.b for r in shards) <= 8
    assert sum(r.c <= 500_000 <= r.d for r in shards) <= 8


def test_texts_with_a_common_beginning_lie_apart(spark):
    rows = [(i, "t", f"https://site.example/{i % 40:02}", 1, None) for i in range(4000)]
    found = shard_documents(spark.createDataFrame(rows, DOCS), ["lang", "length"])
    assert found.groupBy("lang").agg(F.min("curve").alias("at")).select("at").distinct().count() > 25
    assert found.where("lang = 'https://site.example/07'").select("shard").distinct().count() <= 2
