"""Transducers and source comparison against plain versions. The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailstar.llm import source_terms
from retailstar.llm.source_terms import source_divergence
from retailstar.llm.transducer import Transducer


def look_up(transducer, words):
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return transducer.places(data, ends - [len(w) for w in words], ends).tolist()


@pytest.mark.parametrize("seed", range(5))
def test_transducer_numbers_terms_in_order(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 6))).encode() for _ in range(400)]
    terms = sorted(set(words[:200]))
    transducer = Transducer.build(terms)
    assert look_up(transducer, words) == [terms.index(w) if w in terms else -1 for w in words]


def test_equal_endings_share_states():
    transducer = Transducer.build([a + b"ation" for a in (b"cre", b"n", b"rel", b"st")])
    assert len(transducer.final) == 6 + 6  # along "ation", and after "", c, cr, r, re, s
    assert look_up(Transducer.build([]), [b"a"]) == [-1]


def plain(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(whole[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("seed, held", [(1, 24), (2, 1)])
def test_equals_plain_version(spark, monkeypatch, seed, held):
    if held == 1:  # many small transducers, and as many passes over the texts
        monkeypatch.setattr(source_terms, "TERMS", 16)
        monkeypatch.setattr(source_terms, "COMPARED", 8)
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcXYé𝄞ж", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(rng.choice([" ", "-", "9", "\n"]).join(rng.choices(words, k=rng.randint(0, 40))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None])) for _ in range(200)]
    rows += [(None, "xx", "a"), ("", "xx", "b"), ("a b", "yy", None)]
    found = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 8, 5, held)
    assert sorted(map(tuple, found.collect())) == plain(rows, 8, 5)


def test_odd_tables(spark):
    schema = "text string, lang string, source string, term string, place int, n int"
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0
    found = source_divergence(spark.createDataFrame([("a", "en", "s", "x", 1, 1)] * 3, schema), 1).collect()
    assert found == []
