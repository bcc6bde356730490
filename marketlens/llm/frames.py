"""Shared pieces: stored intermediate tables, word splitting and running sums over a total order."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ship_package
from marketlens.sources.store import work_dir

#: Java and Python classes of the characters that separate words, and of those in words.
SPACE, WORD = r"\x20\x09-\x0D", r"[^\x20\x09-\x0D]+"

#: Distinct words whose hash a Python worker remembers; about 100 MB.
REMEMBERED = 500_000


def fresh_folder(spark, purpose: str) -> str:
    """A new folder name below the session's shared working folder."""
    return work_dir(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then read files that survive lost executors, instead of
    computing their input again.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = fresh_folder(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """64-bit hashes of words, computed on first use; forgets all of them when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_random = np.random.default_rng(4_711)
_BYTES = _random.integers(0, 2**63, 256, dtype=np.uint64)
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: A text is hashed in pieces of about this many bytes, and longer words on their own.
_LONG = 1 << 17
_SEPARATOR = re.compile(rb"[ \t\n\r\x0b\x0c]")
_ODD = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(2 * _LONG, _ODD, np.uint64))
_INVERSES = np.cumprod(np.full(2 * _LONG, pow(_ODD, -1, 1 << 64), np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, computed for all words at once.

    A word's hash adds up its bytes, each times a power of its place: the
    difference of two running sums, moved back to the word's start.
    """
    text, start, out = text.rstrip(), 0, [np.empty(0, np.uint64)]
    while start < len(text):
        cut = _SEPARATOR.search(text, start + _LONG)
        end = cut.start() if cut else len(text)
        last = text[start:end].rsplit(None, 1)[-1] if end - start > _LONG else b""
        last = last if len(last) > _LONG else b""
        data = np.frombuffer(text, np.uint8, end - len(last) - start, start)
        edges = np.flatnonzero(np.diff(~_SPACES[data], prepend=False, append=False))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)])])
        out.append((sums[edges[1::2]] - sums[edges[::2]]) * _INVERSES[edges[::2]])
        if last:
            out.append(np.array([xxhash.xxh3_64_intdigest(last)], np.uint64))
        start = end
    return np.concatenate(out)


def bit_words(keys: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits (a power of two) in which the lowest bits of each key, a long, are marked.

    Its size is fixed: with many keys more bits are set than needed, so that it
    may only serve to skip rows early.
    """
    key = keys.select(F.col(keys.columns[0]).bitwiseAND(F.lit(bits - 1)).alias("k"))
    marks = key.groupBy(F.shiftright("k", 6).alias("i")).agg(F.expr("bit_or(shiftleft(1L, cast(k & 63 as int)))").alias("w")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[marks["i"].to_numpy()] = marks["w"].to_numpy()
    return table


def maybe_in(rows: DataFrame, keys: DataFrame, by: list[str], bits: int = 1 << 24) -> DataFrame:
    """Add ``_maybe`` to ``rows``: false only if no row of ``keys`` has the same values in ``by``.

    Looks up a bit table of 2 MB, so that a join with ``keys`` need not shuffle
    rows that surely have no partner.
    """
    table = bit_words(keys.select(F.xxhash64(*by)), bits)
    one = rows.sparkSession.createDataFrame([(table.tolist(),)], "_bits array<long>")
    place = F.xxhash64(*by).bitwiseAND(F.lit(bits - 1))
    word = F.get("_bits", F.shiftright(place, 6).cast("int"))
    return rows.crossJoin(F.broadcast(one)).withColumn("_maybe", F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1).drop("_bits")


def without(docs: DataFrame, gone: DataFrame, by: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``by`` occurs in ``gone``; rows where it is null stay.

    Only rows that may have a partner are shuffled for the join.
    """
    held = maybe_in(docs.select(by, F.struct("*").alias("_row")), gone, [by])
    joined = held.where(f"_maybe and {by} is not null").join(gone.select(by), by, "left_anti")
    rest = held.where(f"not _maybe or {by} is null")
    return rest.select("_row").unionByName(joined.select("_row")).select("_row.*")


def running_sums(df: DataFrame, by: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``_before``: the sum of ``value`` over earlier rows with equal ``by``, in the given order.

    Rows are spread by range over (by, order), so one value of ``by`` may hold
    any share of them.  Each task adds up its own rows; what earlier tasks hold
    comes from a table with one row for each task and value of ``by``.  The
    order must be total for the result to be unique; ``value`` is a long.
    """
    schema = df.select("*", F.lit(0).alias("_part"), F.lit(0).cast("long").alias("_local")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip(*(batch.column(c).to_pylist() for c in by))) if by else [()] * batch.num_rows
            local = np.empty(batch.num_rows, np.int64)
            for i, (key, v) in enumerate(zip(keys, batch.column(value).to_pylist())):
                if key != last:
                    last, total = key, 0
                local[i] = total
                total += v
            columns = [*batch.columns, pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(local)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    ranged = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    rows = stored(ranged.mapInArrow(add, schema), "running-sums")
    earlier = Window.partitionBy(*(F.col(f"_{c}") for c in by)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(F.col("_part"), *(F.col(c).alias(f"_{c}") for c in by))
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .withColumnRenamed("_part", "_of")
    )
    match: Column = F.col("_part") == F.col("_of")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(offsets, match).select(*df.columns, (F.col("_offset") + F.col("_local")).alias("_before"))
