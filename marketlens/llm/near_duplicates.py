"""Near-duplicate documents: a Hamming join over MinHash signatures, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and a signature of 16-bit
   MinHash values.  Equal sets are one class from here on.
2. The signature is cut into chunks of four values.  Each chunk is looked up once
   for each value that may be wrong.  At the lowest similarity allowed here (0.8)
   a linked pair differs in more than one value of every chunk, and so meets in
   no lookup, with a probability of about one in a million.
3. Classes that meet in a lookup and whose signatures differ in at most
   ``FARTHEST`` values form candidate groups.  A linked pair differs in more with
   a probability below one in ten million.
4. Inside a candidate group the full sets are compared, and links that join
   the group's true components are kept.

Steps 3 and 4 search outwards from one member at a time, so a group yields
fewer links than members, not all its pairs.  Groups too large for one task are
cut into blocks, and every two blocks meet in some task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import WordHashes, maybe_in, stored
from marketlens.llm.graph import components
from marketlens.session import ship_package

CHUNKS, CHUNK = 8, 4
#: Values in which the signatures of candidates may differ.
FARTHEST = 20
#: Members of a candidate lookup, and bytes of text of a candidate group, that one block holds.
BLOCK_ROWS, BLOCK_BYTES = 5_000, 16_000_000

_rng = np.random.default_rng(20_240)
_FACTORS = _rng.integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words; of the whole text if it has fewer."""
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + words[k : len(words) - width + 1 + k]
    return (mixed ^ (mixed >> np.uint64(32))) * _STEP


def _signatures(sets: list[np.ndarray]) -> list[bytes]:
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), np.uint16)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        least = np.minimum.reduceat(flat * factor + shift, starts)
        out[:, k] = (least * _STEP) >> np.uint64(48)
    return [row.tobytes() for row in out]


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, keys, signatures, waiting, size = [], [], [None] * batch.num_rows, [], 0
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or b"").lower().split()
                found = np.unique(shingles(hashes.of(words), width)) if words else ()
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if words else None)
                if words:
                    waiting.append((row, found))
                    size += len(found)
                if waiting and (size > 50_000 or row == batch.num_rows - 1):
                    for (at, _), s in zip(waiting, _signatures([x for _, x in waiting])):
                        signatures[at] = s
                    waiting, size = [], 0
            if waiting:
                for (at, _), s in zip(waiting, _signatures([x for _, x in waiting])):
                    signatures[at] = s
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "class_key", "signature"],
            )

    return run


def _reach(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest of the graph in which ``near`` tells the neighbours among given members."""
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            hit = near(at, rest)
            found = rest[hit].tolist()
            if found:
                yield from ((at, x) for x in found)
                queue += found
                rest = rest[~hit]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list]:
    """Columns behind the first ``keys`` of each run of rows with equal keys, as lists; rows come sorted."""
    last, held = None, []
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for key, *row in zip(zip(*columns[:keys]), *columns[keys:]):
            if key != last:
                if len(held) > 1:
                    yield list(zip(*held))
                last, held = key, []
            held.append(row)
    if len(held) > 1:
        yield list(zip(*held))


def _links(found: Iterator[tuple[int, int]], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, int]] = []
    for link in found:
        held.append(link)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*held)], names=["a", "b"])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*held)], names=["a", "b"])


def _within_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for ids, signatures in _groups(batches, 3):
            table = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(ids), -1)
            for a, b in _reach(len(ids), lambda at, rest: (table[rest] != table[at]).sum(1) <= FARTHEST):
                yield ids[a], ids[b]

    return _links(found())


def _confirmed(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links_of(ids: tuple, texts: tuple, hashes: WordHashes) -> Iterator[tuple[int, int]]:
        sets = [np.unique(shingles(hashes.of(t.lower().split()), width)) for t in texts]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, local = np.unique(np.concatenate(sets), return_inverse=True)
        holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(local, kind="stable")]
        ends = np.cumsum(np.bincount(local))
        begins = np.concatenate([[0], ends[:-1]])

        def near(at: int, rest: np.ndarray) -> np.ndarray:
            own = local[starts[at] : starts[at + 1]]
            lengths = ends[own] - begins[own]
            places = np.repeat(begins[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[places], minlength=len(ids))[rest]
            return 100 * shared >= percent * (sizes[rest] + sizes[at] - shared)

        for a, b in _reach(len(ids), near):
            yield ids[a], ids[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        return _links(link for ids, texts in _groups(batches, 3) for link in links_of(ids, texts, hashes))

    return run


def _meet(members: DataFrame, key: str, blocks) -> DataFrame:
    """Rows copied so that every two members of a key share (key, i, j), in blocks once a key needs more than one."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
        lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")),
    )
    return (
        members.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_pair", F.explode(pairs))
        .withColumns({"i": F.col("_pair.i"), "j": F.col("_pair.j")})
        .drop("_blocks", "_pair")
        .repartition(key, "i", "j")
        .sortWithinPartitions(key, "i", "j")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text, any others).

    A-Z are lower-cased; words are separated by ASCII white space.  Documents
    are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths (80 or more);
    ``component_id`` is the smallest id reachable over links, and the document
    that has it is kept.

    A text with fewer words is one shingle.  A null or blank text has no
    shingles, is linked with nothing and is kept.  Rows with the same id count
    as one document for links.  A row without an id takes its class's smallest
    id, and is kept only if its class has none.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stored(source.mapInArrow(_describe(width), "doc_id long, n_shingles long, class_key binary, signature binary"), "shingles")
    classes = stored(
        rows.where("class_key is not null and doc_id is not null")
        .groupBy("class_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")),
        "classes",
    )

    lookups = []
    for c in range(CHUNKS):
        values = [F.substring("signature", 2 * (c * CHUNK + k) + 1, 2) for k in range(CHUNK)]
        lookups += [F.xxhash64(F.lit(c * CHUNK + k), *values[:k], *values[k + 1 :]) for k in range(CHUNK)]
    looked_up = classes.select("doc_id", F.explode(F.array(*lookups)).alias("lookup"))
    crowded = looked_up.groupBy("lookup").agg(F.count("*").alias("n")).where("n > 1")
    meeting = looked_up.join(crowded, "lookup").join(classes.select("doc_id", "signature"), "doc_id")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    candidates = _meet(meeting, "lookup", blocks).select("lookup", "i", "j", "doc_id", "signature")
    groups = components(candidates.mapInArrow(_within_distance, "a long, b long"))

    members = groups.withColumnRenamed("node", "doc_id")
    near = maybe_in(source.where("doc_id is not null"), members, ["doc_id"]).where("_maybe").drop("_maybe")
    texts = stored(members.join(near, "doc_id"), "candidate-texts")
    sizes = texts.groupBy("component").agg(F.sum(F.length("text")).alias("bytes"))
    blocks = F.ceil((F.col("bytes") + 1) / BLOCK_BYTES)
    compared = _meet(texts.join(sizes, "component"), "component", blocks).select("component", "i", "j", "doc_id", "text")
    linked = components(compared.mapInArrow(_confirmed(width, percent), "a long, b long"))

    final = classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "class_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        rows.join(stored(final, "final-classes"), "class_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
    )


def document_components(spark, root: str) -> DataFrame:
    """Near-duplicate components of the table ``documents`` over 3-word shingles at 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
