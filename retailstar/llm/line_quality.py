"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of its neighbours; transitions
between the labels make a verdict carry over to the lines around it. The chance of each line being
good, by the forward-backward algorithm, is averaged by line length and calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailstar.llm.labelled import labelled_sample
from retailstar.llm.words import Texts, mix, shingles, text_chunks, words

_CLASSES = {
    "symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "small": bytes(range(97, 123)),
    "digits": b"0123456789", "shouts": b"!", "marks": b"?,.;:()[]{}\"'=/\\_-+~^@`",
}
_MEMBERS = {name: np.isin(np.arange(256), list(values)) for name, values in _CLASSES.items()}


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and visible bytes of every line that has a word, and where each text's lines begin."""
    found = words(texts)
    owner = found.owner()
    if not len(owner):
        return np.zeros((0, 0)), np.zeros(0), np.zeros(len(texts) + 1, np.int64)
    line = np.cumsum(texts.data == 10)[found.starts] + owner
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    last = np.append(first[1:], len(line)) - 1
    bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
    n_words = last - first + 1

    def in_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.float64), first)

    visible = in_line(found.ends - found.starts)
    shares = []
    for members in _MEMBERS.values():
        total = np.concatenate([[0], np.cumsum(members[texts.data])])
        shares.append((total[found.ends[last]] - total[found.starts[first]]) / visible)
    same = np.zeros(len(owner), dtype=bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    runs, run_bounds = shingles(found, 4, whole_if_short=False)
    run_owner = np.repeat(np.arange(len(texts)), np.diff(run_bounds))
    tagged = mix(runs + run_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged)
    twin = tagged[order][1:] == tagged[order][:-1]
    twins = np.zeros(len(owner), dtype=bool)
    at = found.bounds[run_owner] + np.arange(len(runs)) - run_bounds[run_owner]
    twins[at[order[1:][twin]]] = True
    twins[at[order[:-1][twin]]] = True
    shares += [in_line(same) / n_words, in_line(twins) / n_words]
    plain = np.stack(shares, axis=1)
    own = np.column_stack([np.ones(len(first)), plain, np.minimum(8 * plain, 1), visible / n_words / 10, np.log(n_words) / 5])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    after[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    return np.hstack([own, before, after]), visible, bounds


def _joined(products: np.ndarray, place: np.ndarray, back: bool) -> np.ndarray:
    """Products of each line's 2x2 matrix with those of all lines before it in its text, or after it, up to a factor.

    products: 2 x 2 x lines; place: number of such lines. Every pass doubles the lines a product covers,
    so the passes grow with the logarithm of the longest text.
    """
    step, at = 1, np.flatnonzero(place)
    entries = [products[i, j] for i in (0, 1) for j in (0, 1)]
    while len(at):
        one, other = ([x.take(side) for x in entries] for side in ((at - step, at) if back else (at, at + step)))
        both = [one[2 * i] * other[j] + one[2 * i + 1] * other[2 + j] for i in (0, 1) for j in (0, 1)]
        scale = 1 / sum(both)
        for entry, joined in zip(entries, both):
            entry[at] = joined * scale
        step *= 2
        at = at[place[at] >= step]
    return products


def chain_marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 for every line, and the expected number of transitions between labels.

    scores: log-odds of label 1 by the line's features; moves: 2x2 weights of transitions.
    """
    counts = np.diff(bounds)
    before = np.arange(len(scores)) - np.repeat(bounds[:-1], counts)
    after = np.repeat(counts, counts) - before - 1
    bad = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    node = np.stack([1 - bad, bad])
    step = moves[:, :, None] * node
    # A text's first line has no label before it, and its last line none after it.
    forward = _joined(np.where(before > 0, step, node), before, True).sum(axis=0)
    ahead = np.ones_like(step)
    ahead[:, :, :-1] = np.where(after[:-1] > 0, step[:, :, 1:], 1.0)
    backward = _joined(ahead, after, False).sum(axis=1)
    inner = np.flatnonzero(before)
    pairs = forward[:, None, inner - 1] * step[:, :, inner] * backward[:, inner]
    both = forward * backward
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class LineModel:
    """weights: log-odds of a bad line per feature; moves: transition weights; slope and offset: calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, features: np.ndarray, visible: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of a good line for every text with lines, else 0, as log-odds."""
        share = np.zeros(len(bounds) - 1)
        if len(features):
            bad, _ = chain_marginals(features @ self.weights, bounds, self.moves)
            filled = np.diff(bounds) > 0
            begin = bounds[:-1][filled]
            share[filled] = np.add.reduceat((1 - bad) * visible, begin) / np.add.reduceat(visible, begin)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))


def _descend(start: np.ndarray, slope, steps: int, rate: float) -> np.ndarray:
    """Minimise by gradient steps whose size adapts to each parameter (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = slope(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def fit_lines(features: np.ndarray, visible: np.ndarray, bounds: np.ndarray, quality: np.ndarray, rounds: int = 2) -> LineModel:
    """Fit the field to documents labelled as a whole.

    At first all lines of a bad document count as bad. Later rounds let its lines that look good
    count as good, except for the worst one.
    """
    owner = np.repeat(np.arange(len(quality)), np.diff(bounds))
    truth = 1.0 - quality[owner]
    width, inner = features.shape[1], np.ones(len(truth), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    x = np.zeros(width + 4)
    for _ in range(rounds):
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (truth[:-1][inner[1:]].astype(int), truth[1:][inner[1:]].astype(int)), 1)

        def slope(x: np.ndarray) -> np.ndarray:
            bad, expected = chain_marginals(features @ x[:width], bounds, np.exp(x[width:].reshape(2, 2)))
            return np.append(features.T @ (bad - truth), (expected - pairs).ravel()) / len(truth) + 1e-4 * x

        x = _descend(x, slope, 100, 0.1)
        alone = 1 / (1 + np.exp(-np.clip(features @ x[:width], -30, 30)))
        worst = np.full(len(quality), -1.0)
        np.maximum.at(worst, owner, alone)
        truth = ((quality[owner] == 0) & ((alone > 0.5) | (alone == worst[owner]))).astype(float)
    model = LineModel(x[:width], np.exp(x[width:].reshape(2, 2)))
    odds = model.good_share(features, visible, bounds)

    def calibrate(x: np.ndarray) -> np.ndarray:
        gap = 1 / (1 + np.exp(-np.clip(x[0] * odds + x[1], -30, 30))) - quality
        return np.array([gap @ odds, gap.sum()]) / len(odds) + 1e-4 * x

    model.slope, model.offset = map(float, _descend(np.array([1.0, 0.0]), calibrate, 500, 0.05))
    return model


def fit_line_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> LineModel | None:
    """Fit on up to per_class good and as many bad documents; None unless there are both.

    labels: doc_id, quality (1 good, 0 bad, null unknown). Only line features reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                features, visible, bounds = line_features(chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([features[a:b].astype(np.float32).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     pa.array([visible[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     batch.column("label").slice(chunk.first, len(chunk)).cast(pa.int32())],
                    names=["features", "visible", "label"])

    sample = labelled_sample(documents, labels.select("doc_id", labels["quality"].alias("label")), per_class)
    rows = sample.mapInArrow(run, "features binary, visible binary, label int").toArrow()
    quality = rows.column("label").to_numpy().astype(float)
    visible = [np.frombuffer(x, np.float64) for x in rows.column("visible").to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in visible])]).astype(np.int64)
    if len(set(quality)) < 2 or not bounds[-1]:
        return None
    flat = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).astype(np.float64)
    return fit_lines(flat.reshape(bounds[-1], -1), np.concatenate(visible), bounds, quality)


def score_line_quality(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """doc_id, score (0 to 1, higher: better) and bad_lines (chance above one half) of every row.

    A null text, or one without words, scores 0. Without a model all other texts score 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                features, visible, bounds = line_features(chunk)
                filled = np.diff(bounds) > 0
                score, bad_lines = np.where(filled, 0.5, 0.0), np.zeros(len(chunk), np.int64)
                if model and len(features):
                    odds = model.slope * model.good_share(features, visible, bounds) + model.offset
                    score = np.where(filled, 1 / (1 + np.exp(-odds)), 0.0)
                    bad, _ = chain_marginals(features @ model.weights, bounds, model.moves)
                    bad_lines[filled] = np.add.reduceat((bad > 0.5).astype(np.int64), bounds[:-1][filled])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(score), pa.array(bad_lines)],
                    names=["doc_id", "score", "bad_lines"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, bad_lines bigint")
