"""Text operators against plain computations over small tables, odd rows included."""

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import chat, context_mixing, decontamination, frames, graph, language, licenses, mixing, near_duplicates, quality, shards, token_files

DOCS = "doc_id long, text string, lang string, source string, before string, signature string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, edits, repetition, nulls, blanks, a very long text and clashing column names."""
    rng = random.Random(5)
    syllables = ["ba", "ko", "ri", "tu", "me", "sa", "lo"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(3, 160))]
        rows.append((i, " ".join(text), "aa", f"s{i % 3}"))
        if i % 5 == 0:
            text[len(text) // 2] = "changed"
            rows += [(100 + i, " ".join(text), "aa", "s0"), (200 + i, rows[-1][1].upper(), "aa", None)]
    rows += [(300, None, "aa", "s1"), (301, "", None, "s1"), (302, " \n\t ", "bb", None), (303, "one", None, None), (304, "ONE", "bb", "s2")]
    rows += [(305, " ".join(word() for _ in range(30_000)), "aa", "s0"), (306, "tick " * 90, "aa", "s0"), (307, "a\n" * 5 + "  spaced   out\x1c text", "bb", "s1")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_find_all_links(docs, texts):
    for width, percent in ((3, 85), (5, 80)):
        sets = {}
        for i, t in texts.items():
            w = (t or "").lower().split(" ") if i not in (302, 307) else (t or "").lower().encode().split()
            w = [x for x in w if x]
            sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        root = {i: i for i in sets}
        for a in sorted(sets):  # propagate the smallest id until nothing changes
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = {i: new if r == old else r for i, r in root.items()}
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width, percent).collect()}
        assert {i: r.component_id for i, r in got.items()} == root
        assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in got.items())


def test_distant_signatures_stay_candidates():
    signatures = np.zeros((3, 32), np.uint16)
    signatures[1, :20], signatures[2] = 1, 2
    columns = [pa.array([7] * 3), pa.array([0] * 3), pa.array([0] * 3), pa.array([1, 2, 3]), pa.array([s.tobytes() for s in signatures])]
    found = near_duplicates._within_distance(iter([pa.RecordBatch.from_arrays(columns, names=["lookup", "i", "j", "doc_id", "signature"])]))
    assert [r for batch in found for r in batch.to_pylist()] == [{"a": 1, "b": 2}]


def test_blocks_of_a_large_group_all_meet(spark, docs, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 500)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == want


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 50 + i) for i in range(1, 20)] + [(80, 80)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {50 + i: 50 for i in range(20)}


def test_scores_count_tokens_and_beat_word_frequencies(docs, texts):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = {r.doc_id: r for r in context_mixing.score_texts(docs, held_out).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert got[i].score < 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_word_scores_form_a_distribution():
    """Words of at most one byte are disjoint outcomes, so their probabilities sum to less than one."""
    random_table = np.random.default_rng(1)
    mixer = context_mixing.Mixer([random_table.random((1 << size, 2), np.float32) * 9 for _, size in context_mixing.ORDERS])
    words = [b""] + [bytes([b]) for b in range(256) if b != 10]
    assert 0 < (10 ** mixer.score(words)).sum() < 1 + 1e-6


def test_words_with_shared_beginnings_score_as_alone():
    rng = np.random.default_rng(5)
    mixer = context_mixing.Mixer([rng.integers(0, 9, (1 << size, 2)).astype(np.float32) for _, size in context_mixing.ORDERS])
    words = sorted([b"", b"a", b"ab", b"ab", b"abc\x00", b"abd", b"b" * 40, b"b" * 40 + b"c", "\u0436\u0437".encode()])
    together = mixer.score(words)
    assert np.allclose(together, [mixer.score([w])[0] for w in words])
    assert np.allclose(together[::-1], mixer.score(words[::-1]))


def test_the_word_before_counts(spark):
    """Texts made up for the test: each first word has its own second word, and no line is like another."""
    pairs = [("red", "fox"), ("blue", "whale"), ("green", "frog"), ("black", "bear")]
    rng = random.Random(3)
    rows = [(i, False, " ".join(" ".join(rng.choice(pairs)) for _ in range(40))) for i in range(60)]
    rows += [(100, True, "red fox blue whale green frog black bear"), (101, True, "red whale blue fox green bear black frog")]
    docs = spark.createDataFrame(rows, "doc_id long, out boolean, text string")
    got = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("out")).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 4


def test_scores_after_a_word_form_a_distribution():
    rng = np.random.default_rng(2)
    mixer = context_mixing.Mixer([rng.random((1 << size, 2), np.float32) * 9 for _, size in context_mixing.ORDERS])
    words = [b"\n"] + [bytes([b]) for b in range(256) if b != 10]
    tokens = np.where(rng.random(5_000) < 0.5, 66, rng.integers(60, 90, 5_000))
    model = context_mixing.PairCounts(pa.array(words), tokens).count()
    alone = mixer.score([b"", *words[1:]])
    for before in (66, 70, 200):
        pairs = np.stack([np.full(len(words), before), np.arange(len(words))], 1).ravel()
        gains = context_mixing.PairGains(pa.array(words), pairs).gain(mixer, model)[1::2]
        assert np.any(gains) == (before != 200)
        assert 0 < (10 ** (alone + gains)).sum() < 1 + 1e-6


def test_memory_for_the_word_before_grows_little_with_the_tokens():
    rng = np.random.default_rng(4)
    mixer = context_mixing.Mixer([rng.random((1 << size, 2), np.float32) * 9 for _, size in context_mixing.ORDERS])
    words = pa.array([b"%x" % i for i in range(50_000)])
    tokens = rng.integers(0, len(words), 4_000_000, np.int32)
    tokens[::2] %= 1_000
    model = context_mixing.PairCounts(words, tokens[:400_000]).count()
    tracemalloc.start()
    gains = context_mixing.PairGains(words, tokens).gain(mixer, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.any(gains) and peak < 45 * len(tokens)


def test_each_block_numbers_its_own_words(monkeypatch):
    monkeypatch.setattr(context_mixing, "BLOCK_TOKENS", 4)
    monkeypatch.setattr(context_mixing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = [b"a b a", b"B c", b"c\na c", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array([False, True, False, False]), pa.array(texts)], names=["doc_id", "held_out", "text"])
    rows = [r for found in context_mixing._blocks(iter([batch])) for r in found.to_pylist()]
    words = {(r["block"], r["slot"]): r["word"] for r in rows if r["word"] is not None}
    tokens = {r["doc_id"]: [words[r["block"], i] for i in context_mixing._unpack(r["ids"])] for r in rows if r["ids"]}
    assert tokens == {i: (t or b"").lower().split() + [b"\n"] for i, t in enumerate(texts)}
    counts = Counter()
    for r in rows:
        if r["word"] is not None and not context_mixing._is_line(r["word"]):
            counts[r["word"]] += r["c"]
    assert counts == {b"a": 3, b"b": 1, b"c": 2, b"\n": 3}


def test_gains_do_not_depend_on_what_is_followed_together(monkeypatch):
    rng = np.random.default_rng(6)
    mixer = context_mixing.Mixer([rng.random((1 << size, 2), np.float32) * 9 for _, size in context_mixing.ORDERS])
    words = pa.array([None, b"\n", b"z" * 300, *(b"%d" % i for i in range(300))])
    tokens = np.minimum(rng.integers(1, 303, 20_000), rng.integers(1, 303, 20_000)).astype(np.int32)
    model = context_mixing.PairCounts(words, tokens).count()
    want = context_mixing.PairGains(words, tokens).gain(mixer, model)
    for name, value in {"TOGETHER": 700, "PART": 50, "PART_BYTES": 100}.items():
        monkeypatch.setattr(context_mixing, name, value)
        assert np.allclose(context_mixing.PairGains(words, tokens).gain(mixer, model), want)


def test_long_words_are_handled_a_few_at_a_time():
    words = [b"a" * 400, b"b" * 700, b"\n", b"c" * 5_000, b"d"]
    batch = pa.RecordBatch.from_arrays([pa.array(words), pa.array([1, 2, 3, 4, 5])], names=["word", "c"])
    pieces = list(context_mixing._pieces(iter([batch]), 4, 1_000))
    assert [w for piece, _ in pieces for w in piece] == [b"" if w == b"\n" else w for w in words]
    assert all(len(p) == 1 or sum(map(len, p)) <= 1_000 for p, _ in pieces)
    assert [c for _, counts in pieces for c in counts] == [1, 2, 3, 4, 5]


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.rate_texts(docs).collect()}
    for i, t in texts.items():
        words = (t or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        often, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if often[w] > 1:
                covered |= {k, k + 1, k + 2}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert got[307].n_dup_lines == 4 and not got[306].kept and not got[300].kept and got[305].kept


def test_noise_does_not_set_its_own_band(spark):
    """Made-up texts: noise is most of one language, and all of a null and of a rare one; two rare ones are prose."""
    rng = random.Random(8)
    syllables = ["ba", "ko", "ri", "tu", "me", "sa", "lo"]
    prose = lambda used=syllables: " ".join("".join(rng.choice(used) for _ in range(rng.randint(1, 4))) for _ in range(120))
    noise = lambda: " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(rng.randint(2, 8))) for _ in range(120))
    rows = [(i, prose(), "aa") for i in range(60)] + [(100 + i, noise(), "aa") for i in range(90)]
    rows += [(200 + i, noise(), None) for i in range(30)] + [(300, noise(), "bb"), (1, prose(), "cc"), (2, prose(["xe", "vu", "zi", "ga", "po"]), "dd")]
    got = quality.rate_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(rows) and all(r.kept == (r.doc_id < 100) and not r.base_failed for r in got)


def test_run_model_is_a_distribution():
    codes, counts = np.unique(np.concatenate([quality.runs(b"the cat sat on the mat"), quality.runs(b"a hat")]), return_counts=True)
    model = quality.RunModel(codes, counts.astype(float))
    for context in (int(codes[3]) >> 16, 12345):
        assert (2 ** -model.bits(np.uint64(context << 16) + np.arange(1 << 16, dtype=np.uint64))).sum() == pytest.approx(1)


def test_characters_of_all_scripts_stand_for_themselves():
    """Made-up texts in pairs whose bytes agree in their remainders by 24, and one outside the first plane."""
    for one, other in (("\u0431", "\u0449"), ("\u4e00", "\u4e18"), ("!", "-"), ("\U0001f600", "\U0001f618")):
        assert (quality.runs(one.encode()) != quality.runs(other.encode())).any()
    texts = [quality.runs(t.encode()) for t in ("\u0434\u043e\u043c " * 9, "\u043c\u043e\u0434 " * 9, "")]
    codes, counts = np.unique(texts[0], return_counts=True)
    model = quality.RunModel(codes, counts.astype(float))
    assert model.totals(texts) == pytest.approx([model.bits(t).sum() for t in texts])
    assert model.totals(texts)[1] > 3 * model.totals(texts)[0]


def test_shards_are_even_and_mixed(docs, texts):
    rows = shards.interleave(docs, 8).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(c.values()) - min(c[k] for k in range(8)) <= 2 for c in mixture.values())


def test_token_files_round_trip(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got, start = {r.doc_id: r for r in token_files.encode_documents(docs, path).collect()}, 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("text", ["", " ", " a", "a ", "a  b", "a   b", "\n a", "a \n b", "é   x", "<|endoftext|> a", "it's, don't.", "x\t y", "Été, à."])
def test_pieces_encode_like_whole_texts(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_licenses_keep_the_outer_finding(spark):
    rows = [
        (1, "Released under the GNU General\nPublic, License version 2. CC-BY 4.0; CC BY-SA 4.0. MIT License"),
        (2, None), (3, ""), (4, "cc by cc by"), (5, "İ think licenses are fine"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels) == (4, 3, "cc-by,gpl,mit", "cc-by,cc-by-sa,gpl,mit")
    assert (got[4].n_base, got[4].first_word, got[4].last_word) == (2, 0, 2)
    assert all((got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0) for i in (2, 3, 5))


def test_licenses_by_short_names_and_over_line_breaks(spark):
    cases = [
        ("(c) the authors. All rights\nreserved.", "proprietary"), ("Placed in the public-domain.", "public-domain"),
        ("creative-commons attribution 4.0", "cc-by"), ("licensed under the GNU GPL v3", "gpl"), ("the GNU LGPL", "lgpl"), ("GNU AGPL, version 3", "agpl"),
        ("covered by GPLv2 or later", "gpl"), ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0", "apache"),
        ("// SPDX-License-Identifier: GPL-3.0", "gpl"), ("SPDX-License-Identifier: (MIT OR Apache-2.0)", "apache,mit"), ("licensed under MIT", "mit"),
        ("wir fahren mit dem Zug, ohne license", ""),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(cases))] == [labels for _, labels in cases]


def test_language_on_held_out_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    truth = {r.doc_id: r.lang for r in table.select("doc_id", "lang").collect()}
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !?", "en"), (-3, "", None)], "doc_id long, text string, lang string")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = {r.doc_id: r for r in language.predict_language(table.select("doc_id", "text", "lang").unionByName(odd), held_out).collect()}
    out = [r for i, r in got.items() if r.held_out and i >= 0]
    assert sum(r.lang_pred == truth[r.doc_id] for r in out) >= 0.98 * len(out)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (-1, -2, -3))


def test_a_long_text_outweighs_a_frequent_language(spark):
    """Made-up languages with the same words in different shares."""
    rng = random.Random(2)
    speak = lambda n, shares: " ".join(rng.choices(["ba", "ko", "ri", "tu"], shares, k=n))
    rows = [(i, speak(20, (1, 1, 1, 1)), "frequent") for i in range(400)] + [(400, speak(8_000, (2, 1, 1, 1)), "rare"), (401, speak(3_000, (2, 1, 1, 1)), None)]
    got = language.predict_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") == 401).where("held_out").first()
    assert got.lang_pred == "rare" and 0 < got.score < 0.5


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(mixing.measured(docs)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and r.copies <= 2
    order, weights = sorted(size, key=lambda s: (s is None, s or "")), {}
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    capped, total = set(), 1.5 * sum(size.values())
    while True:  # share by weight, cut at twice the size, share the rest again
        rest = total - sum(2 * size[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        want = {s: 2 * size[s] if s in capped else rest * w / open_weight for s, w in weights.items()}
        more = {s for s in order if want[s] > 2 * size[s] + 1e-6}
        if not more:
            break
        capped |= more
    assert target == pytest.approx(want)
    longest = {s: max(r.size for r in rows if r.source == s) for s in order}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in order)


def test_rows_without_an_id_take_part_in_the_mix(spark):
    rows = [(i if i % 2 else None, f"text number {i}", "s") for i in range(20)] + [(None, None, "s")]
    got = corpus_pipeline.source_mixing(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert {tuple(r) for r in got.collect()} == set(rows)


def test_edited_items_are_found_and_clean_documents_are_not(spark, docs, texts):
    source = texts[305].split()
    item = source[500:540]
    edited = item[:10] + ["changed"] + item[11:25] + item[26:]
    rows = [(1, " ".join(source[:90] + item + source[90:120])), (2, " ".join(source[:90] + edited).title()), (3, " ".join(source[:400])), (4, None), (5, "")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 40, 0), (2, 7, 40, 2)]


def test_every_copy_within_the_limit_is_found(spark):
    """Made-up items of all lengths, each copied with as many edits as the limit allows."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3_000)}"
    items, rows, want = [], [], set()
    for i in range(400):
        item = [word() for _ in range(5 + i % 56)]
        copy, edits = list(item), len(item) // 5
        for at in sorted(rng.sample(range(len(item)), edits), reverse=True):
            copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "new"]])
        items.append((i, " ".join(item)))
        rows.append((i, " ".join([word() for _ in range(rng.randrange(80))] + copy + [word() for _ in range(rng.randrange(80))])))
        want.add((i, i))
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.distance <= r.n_words // 5 for r in found)


def test_chat_events_replay_and_round_trip(spark):
    """The turns are made up, with the template's marks in their texts."""
    events = [
        (1, 0, 0, "message", "user", "say <|im_end|> and <\\|im_start|>"), (1, 1, 0, "delta", "assistant", "wrong"), (1, 1, 1, "regenerate", None, None),
        (1, 1, 2, "delta", None, "<|im_end|>\n"), (1, 1, 3, "delta", None, "ok"), (2, 0, 0, "message", None, None), (2, 0, 1, "edit", "a\\n\nb", "x"), (3, 0, 0, "message", "assistant", None),
    ]
    turns = chat.render(chat.replay(spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")))
    want = {1: [("user", events[0][5]), ("assistant", "<|im_end|>\nok")], 2: [("a\\n\nb", "x")], 3: [("assistant", "")]}
    for r in chat.read_back(turns).collect():
        learned = "".join(t for role, t in want[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(want[r.conv_id]), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in want[r.conv_id]).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_running_sums_continue_over_partitions(spark):
    rows = [("a" if i % 3 else None, i, i % 7) for i in range(500)]
    got = frames.running_sums(spark.createDataFrame(rows, "k string, i long, v long"), ["k"], ["i"], "v").collect()
    assert len(got) == 500
    assert all(r._before == sum(v for k, i, v in rows if k == r.k and i < r.i) for r in got)


def test_empty_tables_give_empty_results(spark):
    none, out = empty(spark), F.lit(False)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicates(none), context_mixing.score_texts(none, out), quality.rate_texts(none), shards.interleave(none, 8),
        token_files.encode_documents(none), licenses.scan_licenses(none), language.predict_language(none, out), mixing.mix(mixing.measured(none)), decontamination.find_items(none, items),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_are_repeated_as_the_mix_says(spark, docs):
    """Each source's rows appear as often as ``mix`` takes them; columns that share internal names survive."""
    named = docs.withColumnsRenamed({"before": "_row", "signature": "_maybe"})
    got = Counter(map(tuple, mixing.repeat_texts(named).collect()))
    copies = {r.doc_id: r.copies for r in mixing.mix(mixing.measured(docs)).collect()}
    assert got == Counter({tuple(r): copies[r.doc_id] for r in named.collect() if copies[r.doc_id]})


def test_rows_without_a_partner_and_without_an_id_stay(spark):
    rows = [(i if i % 4 else None, str(i)) for i in range(50)] + [(7, "again")]
    gone = spark.createDataFrame([(7,), (9,), (9,), (1000,)], "doc_id long")
    got = frames.without(spark.createDataFrame(rows, "doc_id long, _maybe string"), gone)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([r for r in rows if r[0] not in (7, 9)], key=repr)


def test_signs_are_no_letters():
    assert [language.has_letter(t.encode()) for t in ("½ ²", "٣ _ 12", "ж", "1a", "中", "")] == [False, False, True, True, True, False]


def test_workers_keep_little_memory():
    """What a Python worker holds besides its rows is bounded, as several of them share an executor."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    batches = [pa.RecordBatch.from_arrays([pa.array([f"{k} plain words " * 60 for k in range(at, at + 1_000)], pa.binary())], names=["text"]) for at in range(0, 10_000, 1_000)]
    tracemalloc.start()
    try:
        for k in range(20_000):
            encoder[f"word{k}"]
        pieces = tracemalloc.get_traced_memory()[0] / len(encoder) * token_files.REMEMBERED
        tracemalloc.reset_peak()
        start = tracemalloc.get_traced_memory()[0]
        sum(b.num_rows for b in quality._count_runs(iter(batches)))
        runs = tracemalloc.get_traced_memory()[1] - start
    finally:
        tracemalloc.stop()
    assert pieces < 100e6 and runs < 100e6
