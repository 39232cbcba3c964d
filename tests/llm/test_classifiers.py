"""Held-out accuracy of both classifiers on made-up documents, and their results for odd rows."""

import random
import time

import numpy as np

from retailstar.llm.line_quality import chain_marginals, fit_line_quality, score_line_quality
from retailstar.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id bigint, text string, label string, score int"
ODD = [(None, None, "x", 1), (-1, "", None, None), (-2, " \n.", "x", 1), (-3, "word", "x", 1), (-3, "word", "x", 1)]


def line(rng, marks=""):
    return " ".join(f"w{rng.randrange(300)}{rng.choice(marks) if marks else ''}" for _ in range(rng.randrange(4, 15)))


def test_line_quality(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        lines = [line(rng) for _ in range(rng.randrange(1, 8))]
        if not good:
            lines += [line(rng, "#$*&") for _ in range(2 * len(lines))]
        rows.append((i, "\n".join(lines), None, None))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    model = fit_line_quality(docs, spark.createDataFrame([x for x in labels if x[0] < 200], "doc_id bigint, quality int"))
    scores = [(r.doc_id, r.score) for r in score_line_quality(docs, model).collect()]
    assert len(scores) == len(rows) + len(ODD)
    held_out = {i: s for i, s in scores if i is not None and i >= 200}
    assert np.mean([(held_out[i] >= 0.7) == bool(q) for i, q in labels[200:]]) > 0.97
    assert [s for i, s in scores if i in (None, -1, -2)] == [0, 0] + [dict(scores)[-2]]
    assert fit_line_quality(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")) is None
    assert {r.score for r in score_line_quality(docs.where("doc_id = -3"), None).collect()} == {0.5}
    assert score_line_quality(docs.limit(0), model).count() == 0


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves, bounds = rng.normal(size=9), rng.uniform(0.2, 2, (2, 2)), np.array([0, 0, 4, 5, 9])
    found, expected = chain_marginals(scores, bounds, moves)
    total = np.zeros((2, 2))
    for a, b in zip(bounds, bounds[1:]):
        n, weight, one, pairs = b - a, 0.0, np.zeros(b - a), np.zeros((2, 2))
        for code in range(1 << n if n else 0):
            y = [(code >> i) & 1 for i in range(n)]
            w = np.exp(sum(scores[a + i] * y[i] for i in range(n))) * np.prod([moves[i, j] for i, j in zip(y, y[1:])])
            weight, one = weight + w, one + w * np.array(y)
            for i, j in zip(y, y[1:]):
                pairs[i, j] += w
        if n:
            np.testing.assert_allclose(found[a:b], one / weight)
            total += pairs / weight
    np.testing.assert_allclose(expected, total)


def test_marginals_of_a_very_long_text():
    """Line by line, next to short texts; and in a time that allows hundreds of fitting steps."""
    rng = np.random.default_rng(4)
    moves, bounds = np.array([[3.0, 0.2], [0.1, 2.0]]), np.array([0, 3, 200_003, 200_003, 200_004])
    scores = rng.normal(size=bounds[-1], scale=3)
    began = time.perf_counter()
    found, expected = chain_marginals(scores, bounds, moves)
    assert time.perf_counter() - began < 5
    node = np.column_stack([1 / (1 + np.exp(scores)), 1 / (1 + np.exp(-scores))])
    forward, backward = node.copy(), np.ones_like(node)
    for t in range(4, 200_003):
        forward[t] *= forward[t - 1] @ moves
        forward[t] /= forward[t].sum()
    for t in range(200_001, 2, -1):
        backward[t] = moves @ (node[t + 1] * backward[t + 1])
        backward[t] /= backward[t].sum()
    both = (forward * backward)[3:200_003]
    np.testing.assert_allclose(found[3:200_003], both[:, 1] / both.sum(axis=1))
    np.testing.assert_allclose(expected.sum(), 2 + 199_999)


def test_toxicity_and_its_sentences(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        sentences = [line(rng) + "." for _ in range(rng.randrange(1, 12))]
        toxic = i % 3 == 0
        if toxic:
            sentences.insert(rng.randrange(len(sentences) + 1), f"{line(rng)} Vile{rng.choice(['', 'ness', 'st'])}, {line(rng)}!")
        rows.append((i, " ".join(sentences), None, None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    model = fit_toxicity(docs, spark.createDataFrame([x for x in labels if x[0] < 300], "doc_id bigint, toxic int"))
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(rows) + len(ODD)
    held_out = {r.doc_id: r for r in found if (r.doc_id or 0) >= 300}
    assert np.mean([(held_out[i].score >= 0.7) == bool(t) for i, t in labels[300:]]) > 0.97
    texts = dict((r[0], r[1].encode()) for r in rows)
    for i, r in held_out.items():
        assert all(b"Vile" in texts[i][s.start : s.start + s.size] for s in r.offending)
    assert {r.score for r in found if r.doc_id in (None, -1)} == {0}
    assert fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0}
