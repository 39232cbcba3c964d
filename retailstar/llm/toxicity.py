"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so its chance is the noisy-or of theirs. Only that
of the document is compared with its label; the sentences' own scores follow, and tell where a
toxic document offends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.labelled import labelled_sample
from retailstar.llm.scratch import Scratch
from retailstar.llm.words import Texts, mix, random_words, text_chunks, words

#: Least evidence for a term to get a weight: the log ratio of its shares, in units of about its standard error.
MIN_EVIDENCE = 4.0
#: Bytes of a word's beginning that count as a term of their own, which covers inflected forms.
STEM = 4

_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128][[not chr(b).isalnum() for b in range(128)]] = 32
_STEM_SALT = random_words(61, 1)[0]


@dataclass
class Terms:
    """term hashes with their sentence; sentences: owner row, first and last byte of each."""

    hashes: np.ndarray
    sentence: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentence_terms(texts: Texts) -> Terms:
    """Words and word beginnings by sentence, in lower case and without punctuation."""
    plain = Texts(texts.first, _LETTERS[texts.data], texts.bounds)
    found = words(plain)
    row = found.owner()
    number = np.cumsum(_ENDS[texts.data])[found.starts] + row
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])) if len(row) else np.zeros(0, np.int64)
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(row))))
    long = np.flatnonzero(found.ends - found.starts > STEM)
    # A word's first bytes are hashed as words of their own.
    heads = words(Texts(0, plain.data[found.starts[long][:, None] + np.arange(STEM)].ravel(), np.arange(0, STEM * len(long) + 1, STEM)))
    last = np.append(first[1:], len(row)) - 1
    return Terms(np.concatenate([found.hashes, mix(heads.hashes ^ _STEM_SALT)]), np.concatenate([sentence, sentence[long]]),
                 row[first], found.starts[first], found.ends[last] if len(row) else first)


@dataclass
class ToxicityModel:
    """terms (sorted hashes) with their weights; bias: log-odds of a sentence without any of them."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, found: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (sentence, term number) pairs of the vocabulary."""
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == found.hashes)
        pairs = np.unique(found.sentence[hit] * len(self.terms) + at[hit])
        return pairs // len(self.terms), pairs % len(self.terms)

    def sentence_odds(self, found: Terms) -> np.ndarray:
        sentence, term = self.known(found)
        return self.bias + np.bincount(sentence, self.weights[term], len(found.owner))


def clean_log(odds: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """log of the chance that none of a document's sentences is toxic."""
    return -np.bincount(owner, np.logaddexp(0, odds), rows)


def fit_noisy_or(sentence: np.ndarray, term: np.ndarray, owner: np.ndarray, toxic: np.ndarray, terms: int,
                 steps: int = 300, rate: float = 0.1, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that make the noisy-or of the sentences fit the documents' labels."""
    x, mean, square = np.zeros(terms + 1), np.zeros(terms + 1), np.zeros(terms + 1)
    x[-1] = -6.0
    for t in range(1, steps + 1):
        odds = x[-1] + np.bincount(sentence, x[term], len(owner))
        clean = np.clip(clean_log(odds, owner, len(toxic)), -50, -1e-9)
        pull = np.where(toxic > 0, -np.exp(clean) / -np.expm1(clean), 1.0)
        slope = pull[owner] / (1 + np.exp(-np.clip(odds, -40, 40)))
        g = np.append(np.bincount(term, slope[sentence], terms), slope.sum()) / len(toxic)
        g[:-1] += penalty * x[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x[:-1], float(x[-1])


def _telling_terms(sample: DataFrame) -> np.ndarray:
    """Terms whose share of documents differs clearly between toxic and other documents of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                found = sentence_terms(chunk)
                row = found.owner[found.sentence]
                order = np.lexsort((found.hashes, row))
                row, hashes = row[order], found.hashes[order]
                fresh = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[: len(row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[fresh].view(np.int64)), pa.array(label[chunk.first + row[fresh]].astype(np.int32))],
                    names=["term", "label"])

    totals = sample.agg(F.greatest(F.sum("label"), F.lit(1)), F.greatest(F.sum(1 - F.col("label")), F.lit(1))).first()
    counts = sample.mapInArrow(run, "term bigint, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    gap = F.log((F.col("toxic") + 0.5) / totals[0]) - F.log((F.col("clean") + 0.5) / totals[1])
    weight = F.abs(gap) * F.sqrt(F.col("toxic") + F.col("clean"))
    return np.sort(counts.where(weight >= MIN_EVIDENCE).select("term").toArrow().column("term").to_numpy().view(np.uint64))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel | None:
    """Fit on up to per_class toxic and as many other documents; None without both or without telling terms.

    labels: doc_id, toxic (1, 0, null unknown). Only vocabulary hits of the sample reach the driver.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    sample = scratch.store(labelled_sample(documents, labels.select("doc_id", labels["toxic"].alias("label")), per_class), "sample")
    vocabulary = _telling_terms(sample)
    model = ToxicityModel(vocabulary, np.zeros(len(vocabulary)), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found = sentence_terms(chunk)
                sentence, term = model.known(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (
                        found.owner, sentence, term, batch.column("label").to_numpy()[chunk.first : chunk.first + len(chunk)])],
                    names=["owner", "sentence", "term", "toxic"])

    if not len(vocabulary):
        return None
    rows = sample.mapInArrow(run, "owner binary, sentence binary, term binary, toxic binary").toArrow().to_pylist()
    scratch.drop(sample)
    parts = [{k: np.frombuffer(v, np.int32).astype(np.int64) for k, v in row.items()} for row in rows]
    documents_before = np.cumsum([0, *(len(p["toxic"]) for p in parts)])
    sentences_before = np.cumsum([0, *(len(p["owner"]) for p in parts)])
    join = lambda name, shift: np.concatenate([p[name] + s for p, s in zip(parts, shift)])
    toxic = join("toxic", np.zeros(len(parts), np.int64))
    if len(set(toxic)) < 2:
        return None
    model.weights, model.bias = fit_noisy_or(
        join("sentence", sentences_before), join("term", np.zeros(len(parts), np.int64)), join("owner", documents_before),
        toxic, len(vocabulary))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1, higher: more toxic) and offending (start, size in bytes, score) of every row.

    Offending are the sentences with a chance above one half. Null texts and texts without words
    score 0, as does everything without a model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                score = np.zeros(len(chunk))
                offending: list[list[dict]] = [[] for _ in range(len(chunk))]
                if model:
                    found = sentence_terms(chunk)
                    odds = model.sentence_odds(found)
                    score = -np.expm1(clean_log(odds, found.owner, len(chunk)))
                    for i in np.flatnonzero(odds > 0):
                        row = found.owner[i]
                        offending[row].append({
                            "start": int(found.starts[i] - chunk.bounds[row]), "size": int(found.ends[i] - found.starts[i]),
                            "score": float(1 / (1 + np.exp(-odds[i])))})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(np.clip(score, 0, 1)),
                     pa.array(offending, pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32(), "score": pa.float64()})))],
                    names=["doc_id", "score", "offending"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, offending array<struct<start: int, size: int, score: double>>")
