"""How the sources of a language differ in their use of terms.

The terms that enough documents of a language have are kept and sorted into transducers. Every text is
then read through its language's transducers, which turn each kept term into its place in the sorted
vocabulary; counts, comparisons and ties go by these places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.indexing import row_index
from retailstar.llm.scratch import Scratch
from retailstar.llm.transducer import Transducer
from retailstar.llm.words import Texts, text_chunks
from retailstar.session import temporary_copies

#: Text that is counted at a time.
CHUNK_BYTES = 4 << 20
#: Terms in one transducer.
TERMS = 1 << 16
#: Transducers that tasks hold at a time, about 2 MB each. More of them take another pass over the texts.
HELD = 24
#: Terms whose shares are compared at a time.
COMPARED = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def term_places(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with A-Z lower-cased, and start, end and text number of every term in them.

    A term is a maximal run of characters that are Latin letters or lie outside ASCII.
    """
    data = _LOWER[texts.data]
    letter = np.concatenate([[False], _LETTER[data], [False]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.bounds] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
    return data, starts, ends, np.searchsorted(texts.bounds, starts, side="right") - 1


def _numbered(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A text column as numbers, and the distinct texts that they stand for; null counts as ''."""
    coded = column.fill_null("").dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def term_documents(documents: DataFrame) -> DataFrame:
    """lang, term and docs: in how many documents of the language the term occurs. Add up docs over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, langs = _numbered(batch.column("lang"))
            for chunk in text_chunks(batch.column("text"), CHUNK_BYTES):
                data, starts, ends, text = term_places(chunk)
                letters = np.ascontiguousarray(data[_LETTER[data]])
                bounds = np.append(0, np.cumsum(ends - starts))
                terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
                coded = terms.dictionary_encode()
                size = max(len(coded.dictionary), 1)
                pairs = np.unique(text * size + coded.indices.to_numpy())
                used, docs = np.unique(lang[chunk.first + pairs // size] * size + pairs % size, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(used // size)).cast(pa.string()), coded.dictionary.take(pa.array(used % size)).cast(pa.string()), pa.array(docs)],
                    names=["lang", "term", "docs"])

    return documents.select("lang", "text").mapInArrow(run, "lang string, term string, docs bigint")


def build_transducers(vocabulary: DataFrame) -> DataFrame:
    """One row per language and stretch of up to TERMS places: lang, first (place), and the transducer's arrays."""

    def build(terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("place")
        built = Transducer.build(term.as_py() for term in terms["term"].cast(pa.binary()))
        arrays = {name: [getattr(built, name).tobytes()] for name in ("edges", "targets", "outputs", "final")}
        return pa.table({"lang": terms["lang"][:1], "first": terms["place"][:1], **arrays})

    stretches = vocabulary.groupBy("lang", F.floor(F.col("place") / TERMS).alias("stretch"))
    return stretches.applyInArrow(build, "lang string, first bigint, edges binary, targets binary, outputs binary, final binary")


def recount(documents: DataFrame, transducers: list) -> DataFrame:
    """lang, source, place and occurrences of the transducers' terms in all texts. Add up occurrences over all rows."""
    shared = documents.sparkSession.sparkContext.broadcast([tuple(row) for row in transducers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(lang, first, Transducer(np.frombuffer(edges, np.int64), np.frombuffer(targets, np.int32),
                                         np.frombuffer(outputs, np.int32), np.frombuffer(final, bool)))
                for lang, first, edges, targets, outputs, final in shared.value]
        for batch in batches:
            lang, langs = _numbered(batch.column("lang"))
            source, sources = _numbered(batch.column("source"))
            by_name = {name: number for number, name in enumerate(langs.to_pylist())}
            for chunk in text_chunks(batch.column("text"), CHUNK_BYTES):
                data, starts, ends, text = term_places(chunk)
                text += chunk.first
                for name, first, transducer in held:
                    if name not in by_name:
                        continue
                    mine = np.flatnonzero(lang[text] == by_name[name])
                    place = transducer.places(data, starts[mine], ends[mine])
                    kept = place >= 0
                    keys = source[text[mine[kept]]].astype(np.int64) * TERMS + place[kept]
                    used, occurrences = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(used), pa.string()), sources.take(pa.array(used // TERMS)).cast(pa.string()),
                         pa.array(used % TERMS + first), pa.array(occurrences)],
                        names=["lang", "source", "place", "occurrences"])

    return documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, place bigint, occurrences bigint")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exact for counts of any size."""
    counted = (count + 5).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", counted, (total + 5 * terms).cast("decimal(19,0)"))


def differences(used: DataFrame) -> DataFrame:
    """lang, a, b (source numbers) and value: differing shares of the two sources, to be added up over all rows.

    used: lang, idle (each source's share of a term that it never has, in source order) and cells
    (source, place and share), for up to COMPARED terms of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, idle, cells in zip(*(batch.column(name) for name in ("lang", "idle", "cells"))):
                source, place, share = (cells.values.field(name).to_numpy() for name in ("source", "place", "share"))
                places, row = np.unique(place, return_inverse=True)
                shares = np.tile(idle.values.to_numpy(), (len(places), 1))
                shares[row, source] = share
                total = sums.setdefault(lang.as_py(), np.zeros((shares.shape[1],) * 2, dtype=np.int64))
                for a in range(len(total)):
                    total[a] += np.abs(shares - shares[:, a : a + 1]).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total.reshape(-1))],
                names=["lang", "a", "b", "value"])

    return used.select("lang", "idle", "cells").mapInArrow(run, "lang string, a int, b int, value bigint")


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50, held: int = HELD) -> DataFrame:
    """Compare every source of a language with each other one, and list the terms it uses more than the language does.

    documents: text, lang, source; other columns are ignored, and null counts as ''. A language
    keeps the terms that at least least_documents of its documents have. A source's share of a kept
    term is 1 + floor(10^9 (count + 5) / (N + 5 V)) for V kept terms that occur N times in it.

    Returns lang, source, part, item, value and rank (by descending value, then item in byte order):
    part 'pair' has a row per other source of the language (item), where value is the sum of all
    differences between their shares, 0 without kept terms; part 'term' has the `top` terms whose
    share in the source exceeds that in the whole language the most, and by how much. An empty table
    gives no rows.

    The result has a row for each pair of a language's sources, and a task holds that many numbers.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "source-terms")
    named = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    docs = term_documents(named).groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    with temporary_copies(spark):
        kept = row_index(docs.where(F.col("docs") >= least_documents).select("lang", "term"), ["lang", "term"], "place")
        vocabulary = scratch.store(kept, "vocabulary")
    transducers = scratch.store(build_transducers(vocabulary), "transducers")
    firsts = [row["first"] for row in transducers.select("first").orderBy("first").collect()]  # one number per TERMS terms
    counted = None
    for at in range(0, max(len(firsts), 1), held):
        portion = transducers.where(F.col("first").isin(firsts[at : at + held])).collect()
        part = recount(named, portion)
        counted = part if counted is None else counted.union(part)
    counts = scratch.store(counted.groupBy("lang", "source", "place").agg(F.sum("occurrences").alias("n")), "counts")

    terms = vocabulary.groupBy("lang").agg(F.count("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = scratch.store(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left").select(
            "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms",
            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number")), "groups")
    share = _share(F.col("n"), F.col("total"), F.col("terms"))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", "place", share.alias("share"))

    whole = counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
    more = shares.join(whole.select("place", share.alias("usual")), "place").withColumn("value", F.col("share") - F.col("usual"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    ranked = more.where("value > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    term_rows = ranked.join(vocabulary.select("place", "term"), "place").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    idle = groups.where("terms > 0").select("lang", F.struct("number", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share")).alias("idle"))
    idle = idle.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list("idle")), lambda x: x["share"]).alias("idle"))
    cells = shares.groupBy("lang", F.floor(F.col("place") / COMPARED)).agg(
        F.collect_list(F.struct(F.col("number").alias("source"), "place", "share")).alias("cells"))
    sums = differences(cells.join(idle, "lang")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = groups.select("lang", "source", F.col("number").alias("a")).join(others, "lang").where("a <> b").join(
        sums, ["lang", "a", "b"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")).union(term_rows)
