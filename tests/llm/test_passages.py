"""Removal of repeated passages against a plain search over all windows."""

import random

from pyspark.sql import functions as F

from marketlens.llm import passages
from marketlens.llm.frames import _LONG, word_hashes

SCHEMA = "doc_id long, text string, start int, anchor string, starts string"


def by_hand(rows, size=13):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - size + 1):
            if i is not None:
                window = tuple(words[k : k + size])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if i is not None and first[tuple(words[k : k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def rows_with_repeats():
    """Made-up texts that share passages of every length around the limit, with odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    shared = [[word() for _ in range(n)] for n in (12, 13, 14, 40, 200)]
    rows = []
    for i in range(120):
        text = [word() for _ in range(rng.randint(0, 60))]
        for p in rng.sample(shared, rng.randint(0, 3)):
            a = rng.randint(0, 8)
            text[len(text) // 2 : len(text) // 2] = p[a:] if rng.random() < 0.5 else p[: len(p) - a]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(200 + i, rows[3 * i][1]) for i in range(20)] + [(250, rows[0][1].upper())]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "tick " * 40), (304, "tick " * 13), (305, "tick " * 12), (306, "tock " * 500)]
    rows += [(307, " ".join(word() for _ in range(40_000)) + " " + " ".join(shared[3])), (5, rows[9][1]), (9, rows[9][1]), (None, rows[9][1])]
    return rows


def test_repeats_are_removed_from_later_documents(spark, monkeypatch):
    rows = rows_with_repeats()
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(4)
    want = by_hand(rows)
    assert sorted(map(tuple, passages.remove_repeats(docs).collect()), key=repr) == want
    monkeypatch.setattr(passages, "SHARD", 3)  # all frequent anchors are dealt by windows
    assert sorted(map(tuple, passages.remove_repeats(docs).collect()), key=repr) == want


def test_no_documents(spark):
    assert passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_words_hash_alike_wherever_they_stand():
    long = b"x" * (_LONG + 1)
    text = b"one  two\n" + long + b" two " + b"three " * 50_000 + b"one " + long
    hashes, words = word_hashes(text).tolist(), text.split()
    assert len(hashes) == len(words)
    assert len({(h, w) for h, w in zip(hashes, words)}) == len(set(words)) == len(set(hashes))
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0
