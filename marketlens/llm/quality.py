"""Quality rules: plain counts of a text, and perplexity bands of each language.

A character model (modified Kneser-Ney over runs of four characters) learns from
texts that look like prose.  Spark counts the runs over all documents.  Every
character of every script stands for itself, as its UTF-16 unit or pair of units.
The distinct runs, which grow far more slowly than the texts, are broadcast.
Documents whose perplexity lies far outside what is usual for prose of their
language are rejected: above are symbols and noise, below is repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import WordHashes, stored
from marketlens.llm.near_duplicates import shingles
from marketlens.session import ship_package

MIN_WORDS, MAX_REPEATED = 50, 50
#: Half-widths of the band around the middle half, in its widths, and the least such width in bits a character.
BELOW, ABOVE, LEAST_WIDTH = 8.0, 6.0, 0.04
#: Share of plain characters from which a text counts as prose.
PROSE = 0.97
#: Prose texts that a language needs for a band of its own.
LEAST_TEXTS = 20
#: Runs that a task counts at once.
COUNTED = 3_000_000
#: Bits of a symbol, and symbols whose costs are looked up together.
UNIT, TOGETHER = 16, 1 << 20
_SYMBOLS = rb"#*$%&|<>"


_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace() or chr(b) in ".,;:?'\"()-")


def is_prose(text: bytes) -> bool:
    """Whether nearly all characters are letters, digits, white space or common punctuation."""
    return len(text) > 0 and 1 - len(text.translate(None, _PLAIN)) / len(text) >= PROSE


def runs(text: bytes) -> np.ndarray:
    """Codes of the four-unit runs of a text, in lower case, with single spaces within and around it and 0 for any digit."""
    plain = " ".join(text.decode("utf-8", "replace").lower().split())
    units = np.frombuffer(f"   {plain} ".encode("utf-16-le"), "<u2").astype(np.uint64)
    units[(units >= ord("0")) & (units <= ord("9"))] = ord("0")
    return (units[:-3] << 48) | (units[1:-2] << 32) | (units[2:-1] << 16) | units[3:]


def _last(codes: np.ndarray, order: int) -> np.ndarray:
    """The runs without all but their last ``order`` units."""
    return codes & np.uint64((1 << UNIT * order) - 1)


class RunModel:
    """Interpolated modified Kneser-Ney probabilities from sorted arrays of runs."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes`` are distinct and ascending; shorter runs count by their distinct predecessors."""
        self.levels = []
        for order in (4, 3, 2, 1):
            contexts, where = np.unique(codes >> UNIT, return_inverse=True)
            kinds = [(counts == k).sum() for k in (1, 2, 3, 4)]
            share = kinds[0] / max(kinds[0] + 2 * kinds[1], 1)
            cut = [min(max(k - (k + 1) * share * kinds[k] / max(kinds[k - 1], 1), 0.1), 0.9 * k) for k in (1, 2, 3)]
            discount = np.choose(np.minimum(counts, 3).astype(np.int64) - 1, cut) if len(counts) else counts
            totals = np.bincount(where, counts, len(contexts))
            self.levels.append((codes, (counts - discount) / totals[where] if len(codes) else counts, contexts, np.bincount(where, discount, len(contexts)) / totals))
            codes, counts = np.unique(_last(codes, order - 1), return_counts=True)
            counts = counts.astype(np.float64)

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), other)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], other)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Bits that the last unit of each run costs after the other three."""
        chance = np.full(len(codes), 0.5**UNIT)
        for order, (keys, values, contexts, left) in zip((1, 2, 3, 4), reversed(self.levels)):
            own = _last(codes, order)
            chance = self._find(keys, values, own, 0.0) + self._find(contexts, left, own >> UNIT, 1.0) * chance
        return -np.log2(np.maximum(chance, 1e-12))

    def totals(self, texts: list[np.ndarray]) -> list[float]:
        """Bits of each text, given by its runs."""
        owner = np.repeat(np.arange(len(texts)), [len(codes) for codes in texts])
        flat, sums = np.concatenate(texts), np.zeros(len(texts))
        for at in range(0, len(flat), TOGETHER):
            found, where = np.unique(flat[at : at + TOGETHER], return_inverse=True)
            sums += np.bincount(owner[at : at + TOGETHER], self.bits(found)[where], len(texts))
        return sums.tolist()


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(found), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(found[at : at + 100_000].view(np.int64)), pa.array(n[at : at + 100_000])], names=["code", "n"])

    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or b""
            if is_prose(text):
                held.append(runs(text))
                size += len(held[-1])
            if size > COUNTED:
                yield from counted()
                held, size = [], 0
    if held:
        yield from counted()


def text_counts(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, their characters, markup symbols, repeated lines, and words in repeated three-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        windows = shingles(hashes.of(words), 3)
        _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) < len(windows):
            again = np.concatenate([counts[where] > 1, [False, False]])
            repeated = int((again | np.roll(again, 1) | np.roll(again, 2)).sum())
    characters = sum(map(len, words)) - len(re.findall(rb"[\x80-\xBF]", text))
    return len(words), characters, sum(text.count(s) for s in (_SYMBOLS[i : i + 1] for i in range(len(_SYMBOLS)))), len(lines) - len(set(lines)), repeated


def rate_texts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang, any others).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and bits (a character, null without text).  A text fails
    the base rules with fewer than 50 words or more than half of them in
    repeated three-word windows.  Of the others, those are kept whose bits lie
    within the band that prose of their language sets.  If theirs has fewer than
    20 such texts, the band comes from prose of all languages, and its upper end
    binds only texts that are not prose.  Without any prose the base rules decide
    alone.  Null is a language of its own, and a null text has no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    counted = texts.select("text").mapInArrow(_count_runs, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, counts = counted["code"].to_numpy().view(np.uint64), counted["n"].to_numpy().astype(np.float64)
    order = np.argsort(codes)
    model = spark.sparkContext.broadcast(RunModel(codes[order], counts[order]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, bits, prose, held, size = [], [], [], [], 0
            for text in batch.column("text"):
                text = text.as_py() or b""
                rows.append(text_counts(text, hashes))
                prose.append(is_prose(text))
                held.append(runs(text))
                size += len(held[-1])
                if size >= TOGETHER or len(rows) == batch.num_rows:
                    # the second unit of a pair is no character of its own
                    characters = [int(((codes & 0xFC00) != 0xDC00).sum()) for codes in held]
                    bits += [total / n for total, n in zip(model.value.totals(held), characters)]
                    held, size = [], 0
            bits = [b if row[0] else None for b, row in zip(bits, rows)]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns, pa.array(bits, pa.float64()), pa.array(prose, pa.bool_())], names=names)

    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bits", "prose"]
    kinds = dict(texts.dtypes)
    schema = f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, " + ", ".join(f"{c} long" for c in names[2:-2]) + ", bits double, prose boolean"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rated = stored(texts.mapInArrow(rate, schema).withColumn("base_failed", failed), "text-ratings")
    usual = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_WIDTH))
    band = [(F.col("q")[0] - BELOW * width).alias("_low"), (F.col("q")[1] + ABOVE * width).alias("_high")]
    prose = rated.where("prose and not base_failed")
    bands = prose.groupBy(F.col("lang").alias("_lang")).agg(usual.alias("q"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).select("_lang", *band)
    overall = prose.agg(usual.alias("q")).select(*(c.alias(n) for c, n in zip(band, ("_least", "_most"))))
    # prose of a rare language costs as much as noise, as the model hardly knows it
    unknown = (F.col("bits") >= F.col("_least")) & (F.col("prose") | (F.col("bits") <= F.col("_most")))
    within = F.when(F.col("_low").isNull(), unknown).otherwise(F.col("bits").between(F.col("_low"), F.col("_high")))
    return (
        rated.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .crossJoin(F.broadcast(overall))  # one row
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .select("doc_id", *names[2:-2], "base_failed", "kept", "bits")
    )


def document_quality(spark, root: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    return rate_texts(spark.read.parquet(f"{root}/documents.parquet"))
