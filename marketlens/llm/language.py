"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

#: Lengths of the n-grams in bytes, and the number of hashed features.
LENGTHS, FEATURES = (2, 3, 4), 1 << 16
#: N-grams that count as independent evidence at most, so scores stay below certainty.
EVIDENCE = 40
_SHORTEST = 1 << 16


def has_letter(text: bytes) -> bool:
    """Whether a text has a letter of any script; signs such as ½ and ² are none."""
    return re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace")))


def features(text: bytes) -> np.ndarray:
    """Hashed n-grams of a text without digits and ASCII punctuation, in lower case, with a space around it."""
    clean = re.sub(rb"[\x00-\x60\x7B-\x7F]+", b" ", text.lower())
    flat = np.frombuffer(b" " + clean + b" " * max(LENGTHS), np.uint8).astype(np.uint32)
    out = []
    for n in LENGTHS:
        code = np.full(len(flat) - max(LENGTHS), n, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) + flat[k : len(flat) - max(LENGTHS) + k]
        out.append((code * np.uint32(0x9E3779B1)) >> np.uint32(16))
    return np.concatenate(out)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if lang not in totals:
                totals[lang], texts[lang] = np.zeros(FEATURES, np.int64), 0
            totals[lang] += np.bincount(features(text.as_py() or b""), minlength=FEATURES)
            texts[lang] += 1
    for lang, total in totals.items():
        found = np.flatnonzero(total)
        at, n = np.append(found, FEATURES), np.append(total[found], texts[lang])
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(n, pa.int64())], names=["lang", "feature", "n"])


def predict_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang, any others).

    Learns from all rows with a text and a language that are not held out; a
    null in ``held_out`` means training.  The whole text decides; ``score`` is the share of the
    predicted language in the posterior, with longer texts counting as 40
    n-grams.  A null text, one without a letter, and every text when nothing
    could be learned get ``und`` with score 0.  The matrix of log-probabilities
    has 65,536 rows and a column for each language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang", F.col("text").cast("binary").alias("text"))
    training = texts.where("not held_out and lang is not null and text is not null").select("lang", "text")
    counted = training.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    counts = np.zeros((FEATURES + 1, len(langs)))
    counts[counted["feature"], counted["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] = counted["n"]
    prior = np.log(np.maximum(counts[-1], 1)) if langs else np.zeros(0)
    smooth = counts[:-1] + 0.5
    model = spark.sparkContext.broadcast((langs, prior - (prior.max() if langs else 0), np.log(smooth / smooth.sum(0)).astype(np.float32)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, prior, matrix = model.value
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if not langs or text is None or not has_letter(text):
                    found.append("und")
                    scores.append(0.0)
                    continue
                used, times = np.unique(features(text), return_counts=True) if len(text) < _SHORTEST else _histogram(text)
                evidence = times.astype(np.float32) @ matrix[used]
                best = int((evidence + prior).argmax())
                scaled = evidence * min(1.0, EVIDENCE / times.sum()) + prior
                chance = np.exp(scaled - scaled.max())
                found.append(langs[best])
                scores.append(float(chance[best] / chance.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    return texts.select("doc_id", "held_out", "text").mapInArrow(predict, f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double")


def _histogram(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(features(text), minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of all ``documents``; a quarter of them, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return predict_language(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
