"""Near-duplicate documents: similarity sketches, banding and exact verification.

Sketching follows "fast similarity sketching": a document's shingles are thrown into
the coordinates of its sketch, round after round with fresh hashes, until every
coordinate holds a value. Two documents agree in a coordinate with a probability equal
to the Jaccard similarity of their shingle sets, and the share of equal coordinates is
concentrated as for independent hashes. Bands of four coordinates bring similar documents
together; only exact comparisons of whole shingle sets make a link.

With 32 bands of 4, two documents of similarity 0.8 share no band with a probability
of (1 - 0.8^4)^32, about 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import components
from retailstar.llm.scratch import Scratch
from retailstar.llm.words import mix, random_words, shingles, text_chunks, words

COORDINATES = 128
ROWS_PER_BAND = 4
BANDS = COORDINATES // ROWS_PER_BAND
#: Pairs whose sketches agree in a smaller share are not compared exactly. At a true
#: similarity of 0.8 the share falls this low with a probability of about 1e-5.
SKETCH_MARGIN = 0.15
#: Documents of one bucket that are compared inside one task; larger buckets are cut into pairs of blocks.
BLOCK = 2000

_EMPTY = np.iinfo(np.uint64).max
_SEEDS = random_words(21, 2 * COORDINATES)
_BAND_ORDER = random_words(22, ROWS_PER_BAND) | np.uint64(1)
_BAND_SALT = random_words(23, BANDS)


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of COORDINATES values per set; set i is values[bounds[i]:bounds[i + 1]], distinct and not empty."""
    sets = len(bounds) - 1
    out = np.full((sets, COORDINATES), _EMPTY, dtype=np.uint64)
    active, owner = np.arange(sets), np.repeat(np.arange(sets), np.diff(bounds))
    for turn in range(2 * COORDINATES):
        hashed = mix(values ^ _SEEDS[turn])
        # The first rounds choose a coordinate by hash; the later ones fill one coordinate each for certain.
        place = (hashed >> np.uint64(57)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        found = np.full(len(active) * COORDINATES, _EMPTY, dtype=np.uint64)
        np.minimum.at(found, owner * COORDINATES + place, hashed)
        found = found.reshape(len(active), COORDINATES)
        held = out[active]
        held = np.where(held == _EMPTY, found, held)
        out[active] = held
        open_ = (held == _EMPTY).any(axis=1)
        if not open_.any():
            return out
        if not open_.all():
            stays = open_[owner]
            values = values[stays]
            owner = (np.cumsum(open_) - 1)[owner[stays]]
            active = active[open_]
    return out


def _distinct_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk: its first row, the distinct shingles of its texts one after another, and their bounds."""
    for chunk in text_chunks(column):
        hashes, bounds = shingles(words(chunk), size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield chunk.first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def profile(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (together the set's identity), bands and an 8-bit sketch per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _distinct_sets(batch.column("text"), size):
                counts = np.diff(bounds)
                filled = np.flatnonzero(counts)
                sketch = np.zeros((len(counts), COORDINATES), dtype=np.uint64)
                keys = np.zeros((len(filled), BANDS), dtype=np.uint64)
                identity = np.zeros((2, len(counts)), dtype=np.uint64)
                if len(filled):
                    sketch[filled] = sketches(values, np.append(bounds[:-1][filled], bounds[-1]))
                    grouped = sketch[filled].reshape(-1, BANDS, ROWS_PER_BAND) * _BAND_ORDER
                    keys = mix(grouped.sum(axis=2, dtype=np.uint64) ^ _BAND_SALT)
                    for i, seed in enumerate(_SEEDS[:2]):
                        identity[i][filled] = np.add.reduceat(mix(values * np.uint64(2 * i + 1) + seed), bounds[:-1][filled])
                low = (sketch & np.uint64(255)).astype(np.uint8)
                band_bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(counts)), pa.array(counts, pa.int64()),
                     pa.array(identity[0].view(np.int64)), pa.array(identity[1].view(np.int64)),
                     _lists(keys.reshape(-1), band_bounds), pa.array([r.tobytes() for r in low], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary")


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id and the sorted distinct shingle hashes of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _distinct_sets(batch.column("text"), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(bounds) - 1), _lists(values, bounds)],
                    names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def _linked(percent: int):
    shared = F.size(F.array_intersect("left_set", "right_set"))
    return 100 * shared >= percent * (F.size("left_set") + F.size("right_set") - shared)


def link_block(group: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join documents of one bucket which no earlier link has joined.

    group: doc_id, component, part (-1: compare all; else only part 0 with part 1), band, bands,
    sketch, shingles. A pair is left to the first band that it shares.
    """
    n, band = len(group), int(group["band"].iloc[0])
    ids, part = group["doc_id"].to_numpy(), group["part"].to_numpy()
    root = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
    earlier = np.stack(group["bands"].to_list())[:, :band]
    sketch = np.stack([np.frombuffer(x, dtype=np.uint8) for x in group["sketch"]])
    sets = [np.ascontiguousarray(s).view(np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    links = []
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        fits = (root[rest] != root[i]) & ((part[rest] != part[i]) | (part[i] < 0))
        fits &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        rest = rest[fits]
        if len(rest):
            rest = rest[(sketch[rest] == sketch[i]).mean(axis=1) >= percent / 100 - SKETCH_MARGIN]
        if len(rest) and band:
            rest = rest[~(earlier[rest] == earlier[i]).any(axis=1)]
        if not len(rest):
            continue
        other = np.concatenate([sets[j] for j in rest])
        at = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        shared = np.add.reduceat((sets[i][at] == other).astype(np.int64), starts)
        for j in rest[100 * shared >= percent * (sizes[rest] + sizes[i] - shared)]:
            if root[j] != root[i]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least percent / 100, directly or by way of others.

    documents: doc_id, text; other columns are ignored. Returns one row per input row: doc_id,
    n_shingles (distinct), component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id).

    Words are lower-cased (A-Z). A text of fewer than shingle_words words is one shingle. A null
    text, or one without words, has no shingles and is linked with nothing. Rows that share a
    doc_id count as one document; rows with a null doc_id are linked with nothing and kept.

    Texts with equal sets are first reduced to one representative. Each bucket then links its
    members to its smallest one, and only buckets that still hold several components have their
    members compared with each other, in blocks that give no more links than documents.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    profiles = scratch.store(profile(documents, shingle_words), "profiles")
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(
        F.min_by(F.struct("doc_id", "bands", "sketch"), "doc_id").alias("first"))
    firsts = scratch.store(classes.select("set_a", "set_b", "first.*"), "firsts")

    banded = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.min("doc_id").alias("leader"), F.count("doc_id").alias("members"))
    members = scratch.store(banded.join(buckets.where("members > 1"), ["band", "key"]), "members")
    pairs = members.where("doc_id <> leader").select("leader", "doc_id").distinct()
    wanted = members.select("doc_id").distinct()
    sets = scratch.store(shingle_sets(documents.join(wanted, "doc_id", "left_semi"), shingle_words), "sets")

    links = (
        pairs.join(sets.withColumnRenamed("shingles", "right_set"), "doc_id")
        .join(sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("left_set")), "leader")
        .where(_linked(percent)).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    first_round = components(links, scratch)

    labelled = members.join(first_round, members["doc_id"] == first_round["node"], "left").select(
        "band", "key", "members", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("members") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    spread = (
        labelled.join(mixed.where("low <> high").select("band", "key"), ["band", "key"])
        .withColumns({"blocks": blocks, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "key", "doc_id", "component", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"),
                F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("part")))
    detailed = spread.join(sets, "doc_id").join(firsts.select("doc_id", "bands", "sketch"), "doc_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(link_block(group, percent), columns=["a", "b"], dtype="int64")

    more = detailed.groupBy("band", "key", "low", "high").applyInPandas(compare, "a bigint, b bigint")
    every = first_round.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    final = components(every, scratch)
    scratch.drop(members, sets)

    labels = firsts.select("set_a", "set_b", F.col("doc_id").alias("first")).join(
        final, F.col("first") == final["node"], "left"
    ).select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    own_row = profiles.select(
        "doc_id", "n_shingles", "set_a", "set_b", (F.col("n_shingles") > 0).alias("filled"))
    alone = own_row.where("not filled or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        own_row.where("filled and doc_id is not null").join(labels, ["set_a", "set_b"])
        .select("doc_id", "n_shingles", "component_id").union(alone)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
