"""Removal of passages that an earlier document already holds.

A window is a run of ``WINDOW`` words.  Every word covered by a window that also
starts in a document with a smaller id is removed.

1. The text is cut into passages: runs of windows that share their anchor, the
   phrase of ``ANCHOR`` words with the least hash in the window.  Equal windows
   have equal anchors, so a repeated window is always found under its anchor.
2. Spark finds anchors that several documents hold.  A bit table of them lets
   the second reading of the texts keep only passages that may recur.
3. Distinct passages are dealt to shards by their anchor.  A shard confirms which
   windows recur, compiles the phrases they form into an Aho-Corasick automaton
   over words, and streams the passages of all documents through it to locate each occurrence.
4. Located windows return to their documents, whose other words are kept.

A passage that a million documents share is one distinct passage.  An anchor
with many passages is dealt by single windows, so no shard outgrows its limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import bit_words, maybe_in, stored, word_hashes
from marketlens.llm.near_duplicates import shingles
from marketlens.session import ship_package

WINDOW, ANCHOR = 13, 5
#: Distinct passages that one automaton is compiled from; an anchor with more is dealt by windows.
SHARD = 8_000
#: Size of the bit table of shared anchors (16 MB); once it is full, more passages are looked at than needed.
BITS = 1 << 27


def _passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows, ends and anchors of the passages of a text."""
    hashes = word_hashes(text)
    if len(hashes) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    phrases = shingles(hashes, ANCHOR)
    windows = np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - ANCHOR + 1)
    anchors = windows.argmin(1) + np.arange(len(windows))
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    starts = np.concatenate([[0], cuts])
    return starts, np.append(cuts, len(windows)), phrases[anchors[starts]].view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(_passages(t)[2]) for t in batch.column(1).to_pylist()]
        if found:
            ids = batch.column(0).to_numpy().repeat([len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], names=["anchor", "doc_id"])


def _suspects(shared):
    """Passages whose anchor has its bit in ``shared``, with their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, keys, begins, anchors, passages = [], [], [], [], []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                starts, ends, found = _passages(text)
                place = found & (BITS - 1)
                hit = np.flatnonzero((bits[place >> 6] >> (place & 63)) & 1)
                if len(hit):
                    words = text.split()
                    ids += [doc_id] * len(hit)
                    keys += [key] * len(hit)
                    begins += starts[hit].tolist()
                    anchors += found[hit].tolist()
                    passages += [b" ".join(words[a : b + WINDOW - 1]) for a, b in zip(starts[hit].tolist(), ends[hit].tolist())]
            columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(begins, pa.int32()), pa.array(anchors, pa.int64()), pa.array(passages, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "start", "anchor", "passage"])

    return run


def _coded(passages: pa.ChunkedArray) -> list[str]:
    """Passages with one character for each word, the same for equal words."""
    words = pc.split_pattern(passages, " ").combine_chunks()
    letters = words.flatten().dictionary_encode().indices.to_numpy().astype("<u4") + 1
    text = letters.tobytes().decode("utf-32-le", "surrogatepass")
    ends = np.cumsum(pc.list_value_length(words).to_numpy()).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _locate(shard: pa.Table) -> pa.Table:
    """For each passage, the first document of each of its windows that recurs."""
    coded = _coded(shard["passage"])
    holders: dict[str, tuple[int, int]] = {}
    for passage, first, last in zip(coded, shard["first"].to_pylist(), shard["last"].to_pylist()):
        for i in range(len(passage) - WINDOW + 1):
            window = passage[i : i + WINDOW]
            a, b = holders.get(window, (first, last))
            holders[window] = a if a < first else first, b if b > last else last
    # phrases: runs of windows that recur, each with the first documents of its windows
    recurring = {window: first for window, (first, last) in holders.items() if first < last}
    automaton = ahocorasick.Automaton()
    for passage in coded:
        run: list[int] = []
        for i in range(len(passage) - WINDOW + 2):
            first = recurring.get(passage[i : i + WINDOW])
            if first is not None and i <= len(passage) - WINDOW:
                run.append(first)
            elif run:
                automaton.add_word(passage[i - len(run) : i + WINDOW - 1], run)
                run = []
    firsts: list[list | None] = [None] * len(coded)
    if len(automaton):
        automaton.make_automaton()
        for row, passage in enumerate(coded):
            for end, run in automaton.iter(passage):
                found = firsts[row] = firsts[row] or [None] * (len(passage) - WINDOW + 1)
                begin = end - WINDOW + 2 - len(run)
                found[begin : begin + len(run)] = run
    located = pa.table([shard["deal"], shard["key"], shard["last"], pa.array(firsts, pa.list_(pa.int64()))], names=["deal", "key", "last", "firsts"])
    return located.filter(pc.is_valid(located["firsts"]))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, starts): where windows that an earlier document holds start in ``docs`` (doc_id, text_key, text).

    Only texts with such a window have a row; ``starts`` counts words from 0.
    """
    spark = docs.sparkSession
    anchors = docs.select("doc_id", "text").mapInArrow(_anchors, "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    table = spark.sparkContext.broadcast(bit_words(shared.select("anchor"), BITS))
    suspects = stored(docs.select("doc_id", "text_key", "text").mapInArrow(_suspects(table), "doc_id long, text_key long, start int, anchor long, passage string"), "passages")
    table.destroy()

    crowded = suspects.groupBy("anchor").count().where(F.col("count") > SHARD)
    words = F.split("passage", " ")
    single = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(i.alias("skip"), F.array_join(F.slice(words, i + 1, WINDOW), " ").alias("passage")),
    )
    # a few anchors may be taken for crowded ones; all their passages then are, so they still meet
    parts = F.when(F.col("_maybe"), single).otherwise(F.array(F.struct(F.lit(0).alias("skip"), F.col("passage"))))
    dealt = (
        maybe_in(suspects, crowded, ["anchor"])
        .select("doc_id", "text_key", "start", "anchor", "_maybe", F.explode(parts).alias("part"))
        .select("doc_id", "text_key", (F.col("start") + F.col("part.skip")).alias("start"), F.col("part.passage").alias("passage"),
                F.when(F.col("_maybe"), F.xxhash64("part.passage")).otherwise(F.col("anchor")).alias("deal"))
        .withColumn("key", F.xxhash64("passage"))
    )
    distinct = dealt.groupBy("deal", "key", "passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shards = suspects.count() // SHARD + 1
    located = stored(
        distinct.groupBy(F.pmod(F.xxhash64("deal"), F.lit(shards)).alias("shard"))
        .applyInArrow(_locate, "deal long, key long, last long, firsts array<long>")
        .where(F.exists("firsts", lambda f: f < F.col("last")))
        .drop("last"),
        "located-windows",
    )
    starts = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)), lambda s: s.isNotNull())
    return (
        maybe_in(dealt.drop("passage"), located, ["deal", "key"])
        .where("_maybe")
        .join(located, ["deal", "key"])
        .select("doc_id", "text_key", starts.alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            if starts:
                at = np.array(starts)
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            covered = np.cumsum(change)[:-1] > 0
            sizes.append(len(words))
            removed.append(int(covered.sum()))
            texts.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c] if starts else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text, any others).

    Words are separated by ASCII white space and compared as they are;
    ``kept_text`` joins the words left by single spaces.  Windows are judged on
    the input, not on what is left.  A null text counts as empty.  Texts of
    fewer than 13 words stay whole, and so do rows without an id.  Rows with the
    same id never repeat one another.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    starts = stored(repeated_windows(source.where("doc_id is not null")), "repeated-windows")
    found = maybe_in(source, starts, ["doc_id", "text_key"])
    none = F.lit(None).cast("array<int>").alias("starts")
    whole = found.where("not coalesce(_maybe, false)").select("doc_id", "text", none)
    rest = found.where("_maybe").join(starts, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts")
    return whole.unionByName(rest).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark, root: str) -> DataFrame:
    """What is left of each of the ``documents`` without passages of earlier ones, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
