"""Remove passages that occur earlier in the corpus, byte for byte, across and within documents.

Texts are cut into pieces so that equal passages always meet under the same key. Pieces that repeat
an earlier piece as a whole need no closer look. The distinct pieces of a key are searched for
maximal repeats with an enhanced suffix array; every occurrence of a repeat but the first is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstar.llm.pieces import Pieces, pieces
from retailstar.llm.scratch import Scratch
from retailstar.llm.suffixes import maximal_repeats
from retailstar.llm.words import mix, text_chunks

#: Distinct pieces that one suffix array takes in, about.
PIECES_PER_GROUP = 10_000
#: A key with more distinct pieces than this is searched window by window instead.
CROWD = 100_000


def _piece_rows(documents: DataFrame, length: int) -> DataFrame:
    """key, print, doc_id, start, size of every piece, and known: an equal piece precedes it in the same batch.

    A known repeat is not compared again. It gets a key of its own, which spreads the copies of a
    common passage over all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids = batch.column("doc_id").to_numpy()
            found: list[Pieces] = []
            places = []
            for chunk in text_chunks(batch.column("text")):
                cut = pieces(chunk, length)
                found.append(cut)
                places.append((ids[chunk.first + cut.owner], cut.starts - chunk.bounds[cut.owner]))
            if not found:
                continue
            keys, prints = (np.concatenate([getattr(x, name) for x in found]) for name in ("keys", "prints"))
            doc, start = (np.concatenate([x[i] for x in places]) for i in (0, 1))
            size = np.concatenate([x.ends - x.starts for x in found])
            order = np.argsort(keys ^ mix(prints), kind="stable")
            fresh = (keys[order][1:] != keys[order][:-1]) | (prints[order][1:] != prints[order][:-1])
            fresh = np.concatenate([[True], fresh])[: len(keys)]
            first = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
            known = np.zeros(len(keys), dtype=bool)
            known[order] = (doc[order] != doc[first]) | (start[order] != start[first])
            keys[known] = mix(doc[known].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start[known].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(doc),
                 pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(known)],
                names=["key", "print", "doc_id", "start", "size", "known"])

    return documents.mapInArrow(run, "key bigint, print bigint, doc_id bigint, start int, size int, known boolean")


def _cut_out(texts: DataFrame) -> DataFrame:
    """One row per wanted piece with its bytes. texts: doc_id, text, wanted (key, start, size, crowded)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            owner = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            flat = wanted.flatten()
            start, size = (flat.field(name).to_numpy() for name in ("start", "size"))
            texts = [text.encode() for text in batch.column("text").to_pylist()]
            bodies = [texts[o][s : s + n] for o, s, n in zip(owner, start, size)]
            yield pa.RecordBatch.from_arrays(
                [flat.field("key"), batch.column("doc_id").take(pa.array(owner)), flat.field("start"),
                 flat.field("crowded"), pa.array(bodies, pa.binary())],
                names=["key", "doc_id", "start", "crowded", "body"])

    return texts.mapInArrow(run, "key bigint, doc_id bigint, start int, crowded boolean, body binary")


def _occurrences(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start, size and first of all places of all maximal repeats among the bodies of a bucket."""
    body = table.column("body").combine_chunks().cast(pa.large_binary())
    bounds = np.concatenate([[0], np.cumsum(pa.compute.binary_length(body).to_numpy())])
    data = np.frombuffer(b"".join(body.to_pylist()), dtype=np.uint8)
    ids, begin = (table.column(name).to_numpy() for name in ("doc_id", "start"))
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)] + [[np.zeros(0, bool)]]
    for size, places in maximal_repeats(data, bounds, length):
        owner = np.searchsorted(bounds, places, side="right") - 1
        doc, start = ids[owner], begin[owner] + places - bounds[owner]
        earliest = np.lexsort((start, doc))[0]
        first = (doc == doc[earliest]) & (start == start[earliest])
        for column, values in zip(out, (doc, start, np.full(len(places), size), first)):
            column.append(values)
    return tuple(map(np.concatenate, out))


def repeat_groups(bodies: DataFrame, length: int) -> DataFrame:
    """All occurrences of every maximal repeat of at least `length` bytes, a group's earliest one marked.

    bodies: bucket, doc_id, start, body. Returns doc_id, start, size, first. A repeat is found where all
    its occurrences share a bucket; one that is longer than the bodies comes as several that overlap.
    """

    def run(table: pa.Table) -> pa.Table:
        doc, start, size, first = _occurrences(table, length)
        return pa.table({"doc_id": doc, "start": start.astype(np.int32), "size": size.astype(np.int32), "first": first})

    return bodies.groupBy("bucket").applyInArrow(run, "doc_id bigint, start int, size int, first boolean")


def later_spans(bodies: DataFrame, length: int) -> DataFrame:
    """doc_id, start, size of what the occurrences after the first cover; spans of a bucket that touch are joined.

    Repeats inside repeats so add no rows, however many texts share them.
    """

    def run(table: pa.Table) -> pa.Table:
        doc, start, size, first = _occurrences(table, length)
        order = np.lexsort((start, doc))
        order = order[~first[order]]
        doc, start, end = doc[order], start[order], (start + size)[order]
        if len(doc):
            # Ends only grow within a document; an offset for each one keeps them apart.
            number = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 40
            reach = np.maximum.accumulate(end + number)
            begins = np.flatnonzero(np.concatenate([[True], (start + number)[1:] > reach[:-1]]))
            last = np.append(begins[1:], len(doc)) - 1
            doc, start, end = doc[begins], start[begins], (reach - number)[last]
        return pa.table({"doc_id": doc, "start": start.astype(np.int32), "size": (end - start).astype(np.int32)})

    return bodies.groupBy("bucket").applyInArrow(run, "doc_id bigint, start int, size int")


def _window_repeats(bodies: DataFrame, length: int) -> DataFrame:
    """doc_id, start, size of windows with an earlier equal one: a grouped minimum, however common a window is."""
    at = F.explode(F.sequence(F.lit(0), F.length("body") - length))
    windows = bodies.select("doc_id", "start", "body", at.alias("at")).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), F.substring("body", F.col("at") + 1, F.lit(length)).alias("window"))
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return windows.join(first, "window").where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", F.lit(length).alias("size"))


def repeated_spans(documents: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """doc_id and spans (start, size in bytes; they may overlap) of all passages that occur earlier.

    A passage is any run of `length` bytes; earlier means in a smaller doc_id, or before it in the
    same text. Documents without such passages are left out, as are those without a doc_id or text.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    of_key, of_print = Window.partitionBy("key"), Window.partitionBy("key", "print").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    judged = (
        _piece_rows(texts, length)
        .withColumns({
            "later": F.first(place).over(of_print) != place,
            "mixed": F.min("print").over(of_key) != F.max("print").over(of_key),
            "members": F.count("print").over(of_key),
        })
        .withColumn("later", F.col("known") | F.col("later"))
        .where("later or mixed")
        .select("key", "doc_id", "start", "size", "later", (F.col("members") > crowd).alias("crowded")))
    judged = scratch.store(judged, "judged")

    wanted = judged.where("not later").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "size", "crowded")).alias("wanted"))
    bodies = scratch.store(_cut_out(texts.join(wanted, "doc_id").select("doc_id", "text", "wanted")), "bodies")
    buckets = bodies.count() // PIECES_PER_GROUP + 1
    calm = bodies.where("not crowded").withColumn("bucket", F.pmod("key", F.lit(buckets)))
    spans = (
        judged.where("later").select("doc_id", "start", "size")
        .union(later_spans(calm.select("bucket", "doc_id", "start", "body"), length))
        .union(_window_repeats(bodies.where("crowded"), length)))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs they form."""
    if not spans:
        return text, 0
    kept, at, runs, end = [], 0, 0, -1
    for start, size in sorted((s["start"], s["size"]) for s in spans):
        if start > end:
            kept.append(text[at:start])
            runs += 1
        end = max(end, start + size)
        at = end
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(documents: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Take every passage of `length` bytes or more that occurs earlier out of the texts.

    documents: doc_id, text and any other columns, which stay as they are. Adds repeats: a struct of
    n_bytes (of the input text), n_removed, n_spans (separate runs removed) and kept_sha256 (of the
    remaining bytes). In text, a character that loses some of its bytes goes as a whole.

    Matches are judged on the input, not on what is left. A null text stays null and counts as empty.
    A row without a doc_id stays whole. Rows with the same doc_id and text count as one document and
    are cut alike; if their texts differ, each is cut by the places found in all of them.
    """
    spans = repeated_spans(documents, length, crowd).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = [], []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                whole = (text or "").encode()
                kept, runs = _without(whole, cuts)
                texts.append(text if not runs else kept.decode(errors="ignore"))
                rows.append((len(whole), len(whole) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            counts = pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            others = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*others, counts], names=[*names, "repeats"])

    names = documents.columns
    joined = documents.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    counts = StructType.fromDDL("repeats struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    return joined.mapInArrow(run, StructType([*documents.schema, *counts]))
