"""Near-duplicate documents by 64-bit fingerprints, found by covering locality-sensitive hashing.

A fingerprint bit is set if most shingle hashes of the text have it. Fingerprints that differ in few
bits are found with bit masks of a fixed structure: whatever the differing bits are, one of the masks
leaves them all out, so the two fingerprints are equal under it. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import components
from retailstar.llm.scratch import Scratch
from retailstar.llm.words import random_words

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
PORTION = 1 << 16
#: Buckets of up to this many fingerprints are compared pair by pair, all of them at once.
SMALL = 6


def covering_masks(radius: int) -> np.ndarray:
    """2^(radius + 1) - 1 masks; any `radius` bit positions are all left out by at least one of them.

    Every position has a vector of radius + 1 bits, not zero. Mask v keeps the positions whose
    vector has an odd number of ones in common with v. Fewer vectors than dimensions always leave
    a v that has an even number in common with each, and its mask keeps none of their positions.
    Every mask keeps about half of all positions.
    """
    choices = (1 << (radius + 1)) - 1
    vectors = (np.arange(BITS) % choices + 1).astype(np.uint64)
    kept = np.bitwise_count(vectors & np.arange(1, choices + 1, dtype=np.uint64)[:, None]) % 2
    return (kept.astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of the XXH64 hashes of all runs of words, bit by bit; 0 for a text without words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    runs = max(len(spaces) + 2 - shingle_words, 1)
    starts = np.append(0, spaces + 1)[:runs]
    ends = np.append(spaces, len(joined))[-runs:]
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, runs, PORTION):
        places = zip(starts[first : first + PORTION].tolist(), ends[first : first + PORTION].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def connect(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that join whatever steps of at most `radius` bits join, fewer than members.

    Each member reached takes along all members near it that no other has reached before.
    """
    left, froms, tos = members, [], []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= radius
            reached, left = left[near], left[~near]
            froms.append(np.full(len(reached), at))
            tos.append(reached)
            waiting.extend(reached)
    return np.concatenate([members[:0], *froms]), np.concatenate([members[:0], *tos])


def link_buckets(keys: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside all buckets, given as runs of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    few = np.repeat(sizes <= SMALL, sizes)
    froms, tos = [], []
    for step in range(1, min(SMALL, len(keys))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & few[step:])
        at = at[np.bitwise_count(members[at] ^ members[at + step]) <= radius]
        froms.append(members[at])
        tos.append(members[at + step])
    for bucket in np.flatnonzero(sizes > SMALL):
        a, b = connect(np.unique(members[starts[bucket] : starts[bucket] + sizes[bucket]]), radius)
        froms.append(a)
        tos.append(b)
    return np.concatenate([members[:0], *froms]), np.concatenate([members[:0], *tos])


def similar_fingerprints(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most `radius` bits, directly or by way of others.

    documents: doc_id, text; other columns are ignored. Returns one row per input row: doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable. Words are
    separated by ASCII white space, A-Z count as a-z. A text with fewer than shingle_words words is
    one shingle; a null text, or one without words, has fingerprint zero and is linked like any
    other. A row with a null doc_id belongs to its fingerprint's component, but gives it no id.

    Equal fingerprints are merged before the search. A bucket holds distinct fingerprints that are
    equal in about half of their bits, 8 bytes each in the task that links them.
    """
    scratch = Scratch(documents.sparkSession, "fingerprints")
    own = scratch.store(fingerprints(documents, shingle_words), "own")
    distinct = scratch.store(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    masks = covering_masks(radius)
    # One number names mask and bucket. Should two buckets get the same, their members are compared and not linked.
    keys = [F.col("fingerprint").bitwiseAND(F.lit(int(mask))).bitwiseXOR(F.lit(int(salt)))
            for mask, salt in zip(masks.view(np.int64), random_words(31, len(masks)).view(np.int64))]
    buckets = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_keys, open_members = [], []  # the last bucket so far, which the next batch may continue
        for batch in batches:
            keys, members = batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy()
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (open_keys and open_keys[0][0] != keys[0]):
                yield links(open_keys + [keys[:last]], open_members + [members[:last]])
                open_keys, open_members = [], []
            open_keys.append(keys[last:])
            open_members.append(members[last:])
        if open_keys:
            yield links(open_keys, open_members)

    def links(keys: list[np.ndarray], members: list[np.ndarray]) -> pa.RecordBatch:
        a, b = link_buckets(np.concatenate(keys), np.concatenate(members), radius)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    joined = components(buckets.mapInArrow(run, "a bigint, b bigint"), scratch)
    rooted = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return own.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
