"""Find benchmark items in documents, with edits.

Items and documents are sequences of words.  An item that may differ in ``d``
words is cut into ``d + 1`` pieces: each edit spoils one piece at most, so every
copy within the limit holds at least one piece unchanged.  All places of all
pieces are looked up, which makes the search complete (recall 1 for copies
within the limit).  Each candidate is then checked by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import WordHashes, stored, without
from marketlens.session import ship_package

#: Words of a piece that are looked up at most.
LONGEST = 8
#: Items that are searched for in one pass over the documents.
BLOCK_ITEMS = 20_000
#: Words of documents that are searched together.
STRETCH = 200_000
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """32-bit hashes of the words of a text, without case and ASCII punctuation."""
    lower = (text or b"").decode("utf-8", "replace").lower().encode()
    return (hashes.of(lower.translate(_PLAIN).split()) >> np.uint64(32)).astype(np.uint32)


def passages(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    mixed = np.full(n, size, np.uint32)
    for k in range(size):
        mixed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x01000193)) ^ words[k : k + n]
    return mixed * np.uint32(0x9E3779B1)


def edits_allowed(n_words: int, similarity: float) -> int:
    """Words of an item that may change."""
    return int((1 - similarity) * n_words + 1e-9)


def distance(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn ``item`` into some part of ``words``."""
    place = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(item):
        new = np.concatenate([[k + 1], np.minimum(row[:-1] + (words != word), row[1:] + 1)])
        row = np.minimum.accumulate(new - place) + place
    return int(row.min())


class Items:
    """Pieces of a block of items, by their number of words."""

    def __init__(self, items: list[tuple[int, bytes]], min_words: int, similarity: float):
        hashes = WordHashes()
        self.words = [(i, w) for i, t in items if len(w := words_of(t, hashes)) >= min_words]
        self.distinct = [set(w.tolist()) for _, w in self.words]
        self.allowed = [edits_allowed(len(w), similarity) for _, w in self.words]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for k, ((_, w), allowed) in enumerate(zip(self.words, self.allowed)):
            cuts = [len(w) * j // (allowed + 1) for j in range(allowed + 2)]
            for start, end in zip(cuts, cuts[1:]):
                size = min(end - start, LONGEST)
                pieces.setdefault(size, []).append((int(passages(w[start : start + size], size)[0]), k, start))
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for size, found in pieces.items():
            keys, owners, offsets = (np.array(x, np.int64) for x in zip(*found))
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << 20, bool)
            known[keys >> 12] = True
            self.tables[size] = keys[order].astype(np.uint32), owners[order], offsets[order], known

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, where it would start, where the piece is) for all places of all pieces."""
        for size, (keys, owners, offsets, known) in self.tables.items():
            found = passages(words, size)
            maybe = np.flatnonzero(known[found >> np.uint32(12)])
            first, last = np.searchsorted(keys, found[maybe]), np.searchsorted(keys, found[maybe], "right")
            for place, a, b in zip(maybe[last > first].tolist(), first[last > first], last[last > first]):
                yield from ((item, place - offset, place) for item, offset in zip(owners[a:b].tolist(), offsets[a:b].tolist()))

    def matches(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, words of the item, distance) of the closest place of each item in each document."""
        words = np.concatenate(docs)
        ends = np.cumsum([len(d) for d in docs])
        best: dict[tuple[int, int], int] = {}
        checked: set[tuple[int, int]] = set()
        for item, at, place in self.candidates(words):
            if (item, at) in checked:
                continue
            wanted, allowed = self.words[item][1], self.allowed[item]
            doc = int(np.searchsorted(ends, place, "right"))
            if best.get((doc, item)) == 0:
                continue
            begin, end = int(ends[doc]) - len(docs[doc]), int(ends[doc])
            if begin <= at and at + len(wanted) <= end:  # else pieces of two documents could share the start
                checked.add((item, at))
            part = words[max(at - allowed, begin) : min(at + len(wanted) + allowed, end)]
            if len(self.distinct[item].difference(part.tolist())) <= allowed and (d := distance(wanted, part)) <= allowed:
                best[doc, item] = min(d, best.get((doc, item), d))
        yield from ((doc, self.words[item][0], len(self.words[item][1]), d) for (doc, item), d in best.items())


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """(doc_id, item_id, n_words, distance) for each item of ``items`` (item_id, text) found in a row of ``docs``.

    An item is found if and only if at most ``1 - similarity`` of its ``n_words`` words have
    to change to make it a part of the text.  Items with fewer than
    ``min_words`` words prove no leak and are not searched for; null texts hold
    nothing.  A document with several leaks has a row for each item, clean ones
    have none; repeated rows each have their own.  Items are read in blocks,
    with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, n_words long, distance long"

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, wanted = WordHashes(), block.value

            def found(ids: list, held: list[np.ndarray]) -> pa.RecordBatch:
                rows = [(ids[doc], *rest) for doc, *rest in wanted.matches(held)]
                return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names=["doc_id", "item_id", "n_words", "distance"])

            ids, held, size = [], [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids.append(doc_id)
                    held.append(words_of(text.as_py(), hashes))
                    size += len(held[-1])
                    if size >= STRETCH:
                        yield found(ids, held)
                        ids, held, size = [], [], 0
            if size:
                yield found(ids, held)

        return texts.mapInArrow(run, schema)

    rows = ((r[0], bytes(r[1])) for r in items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator())
    result = spark.createDataFrame([], schema)
    while block := list(islice(rows, BLOCK_ITEMS)):
        result = result.unionByName(search(spark.sparkContext.broadcast(Items(block, min_words, similarity))))
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id has a benchmark item in its text; rows without an id stay."""
    leaks = find_items(docs, items).select("doc_id").distinct()
    return without(docs, stored(leaks, "leaks"))


def document_leaks(spark, root: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
