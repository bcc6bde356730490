"""Divergence of sources against plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long, item string"


def by_hand(rows, least, top=50):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = []
    for lang in documents:
        terms = sorted(t for t, n in documents[lang].items() if n >= least)
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def table(count):
            n = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 5) // (n + 5 * len(terms)) for t in terms}

        tables = {s: table(c) for s, c in groups.items()}
        whole = table(sum(groups.values(), Counter()))
        rank = lambda part, s, found: [(lang, s, part, i, v, k + 1) for k, (i, v) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode())))]
        for s, p in tables.items():
            out += rank("pair", s, [(o, sum(abs(p[t] - q[t]) for t in terms)) for o, q in tables.items() if o != s])
            out += rank("term", s, [(t, p[t] - whole[t]) for t in terms if groups[s][t] and p[t] > whole[t]])[:top]
    return sorted(out)


def made_up(sources=9):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcÄüж") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    rows = []
    for i in range(300):
        s = rng.randrange(sources)
        text = rng.choice([" ", ", ", "1"]).join(rng.choice(words[s * 5 :]) for _ in range(rng.randint(0, 40)))
        rows.append((text.upper() if i % 7 == 0 else text, rng.choice(["aa", "bb", None]), rng.choice([f"s{s}", f"s{s}", None])))
    rows += [(None, "cc", "s1"), ("", "cc", None), ("1 2 3", "aa", "numbers"), ("alone", "dd", "s1"), ("ab " * 50_000, "aa", "s2"), rows[0], rows[0]]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, *r, "x", 1, "y") for i, r in enumerate(rows)], SCHEMA)


def test_divergence_equals_plain_sums(spark, monkeypatch):
    rows = made_up()
    df = frame(spark, rows).repartition(4)
    assert sorted(map(tuple, divergence.source_divergence(df, 5, 10).collect())) == by_hand(rows, 5, 10)
    monkeypatch.setattr(divergence, "ROWS", 3)  # several blocks of groups and of terms
    monkeypatch.setattr(divergence, "COLUMNS", 20)
    assert sorted(map(tuple, divergence.source_divergence(df, 5, 10).collect())) == by_hand(rows, 5, 10)


def test_no_documents(spark):
    assert divergence.source_divergence(frame(spark, [(None, None, None)]).limit(0)).count() == 0


def test_quadtree_differences_equal_dense_ones():
    rng = np.random.default_rng(2)
    for shape in ((1, 1), (3, 70), (17, 5), (30, 300)):
        filled = rng.random(shape) < 0.05
        filled[:, shape[1] // 2 :] &= rng.random() < 0.5
        empty = rng.integers(0, 100, shape[0])
        values = np.where(filled, rng.integers(100, 999, shape), empty[:, None])
        dense = np.abs(values[:, None] - values[None]).sum(2)
        assert (divergence.Quadtree(filled).differences(values, empty) == dense).all()
