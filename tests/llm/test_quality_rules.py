"""Measures against plain Python, cutoffs against their guarantee. The texts and labels are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from retailstar.llm.quality_rules import log_binomial_tail, measures, quality_rules


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    solid = "".join(words)
    return (len(words), len(solid), sum(c in "#*$%&|<>" for c in text), sum(c.isupper() for c in solid),
            len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b c d e f g h", "x " * 9, "é 𝄞 É# |", "a\x0bb\x0cc\rd\x1ce", "\n\na\na \na\n"]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "B#", "ç"]) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(rng.randrange(60))))
    for _ in range(20):
        part = " ".join(str(rng.randrange(99)) for _ in range(12))
        texts.append(f"{part} one {part} two {part[:20]}")
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    found = measures(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {r.doc_id: tuple(r)[2:] for r in found} == {i: counted(t) for i, t, _ in rows}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 300, 5000) for k in (0, 1, 2, 5, 20, 49) if k < n * 0.01]
    df = spark.createDataFrame(cases, "k bigint, n bigint")
    for k, n, found in df.select("k", "n", log_binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = math.fsum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert math.isclose(found, math.log(exact), rel_tol=1e-9, abs_tol=1e-12)


def document(rng, symbols):
    return " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < symbols) for _ in range(60))


def test_cutoffs_spare_good_documents(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(3000):
        bad = i % 10 == 0
        rows.append((i, document(rng, 0.9 if bad else 0.05), "en" if i % 3 else "de"))
        if i % 2 == 0:
            labels.append((i, 0 if bad else 1))
    rows += [(5000 + i, document(rng, 0.9), "fr") for i in range(5)]
    kept = {r.doc_id: r.kept for r in quality_rules(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int"), risk=0.03).collect()}
    good = [kept[i] for i in range(3000) if i % 10]
    assert sum(good) >= 0.97 * len(good)
    assert not any(kept[i] for i in range(0, 3000, 10))
    assert all(kept[i] for i in range(5000, 5005)), "a stratum without labels has no cutoffs"


def test_odd_tables(spark):
    docs = "doc_id bigint, text string, lang string, n_words string"
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 1), (None, 0)], "doc_id bigint, quality int")
    long = document(random.Random(1), 0)
    rows = [(1, long, None, "x"), (1, long, None, "x"), (None, long, "en", None), (2, None, "en", None), (3, "", None, None)]
    found = quality_rules(spark.createDataFrame(rows, docs), labels).collect()
    assert sorted((r.doc_id or 0, r.kept, r.base_failed) for r in found) == [
        (0, True, False), (1, True, False), (1, True, False), (2, False, True), (3, False, True)]
    assert quality_rules(spark.createDataFrame([], docs), labels).count() == 0
    assert quality_rules(spark.createDataFrame(rows, docs), labels.limit(0)).count() == 5
