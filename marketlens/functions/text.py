"""Text normalization for matching demand terms to course texts."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens import presets
from marketlens.functions.columns import col_of


def tokenize(c: str | Column, punctuation: str = presets.TOKEN_PUNCTUATION, aliases=presets.TOKEN_ALIASES) -> Column:
    """Sorted distinct lower-case tokens longer than one character.

    Listed punctuation becomes spaces (``.``, ``+``, ``#`` and ``*`` survive,
    so ``c#`` and ``c++`` stay words), then aliases such as ``c++`` are
    applied.  NULL text gives NULL.
    """
    t = F.translate(F.lower(col_of(c)), punctuation, " " * len(punctuation))
    for old, new in aliases:
        t = F.replace(t, F.lit(old), F.lit(new))
    pieces = F.split(t, r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda x: F.length(x) > 1)))


def stop_words(extra=presets.EXTRA_STOP_TOKENS) -> list[str]:
    """Snowball's Russian stop-word list as shipped with Spark, plus extra tokens."""
    return list(StopWordsRemover.loadDefaultStopWords("russian")) + list(extra)


def drop_stop_tokens(tokens: str | Column, stop: list[str], drop_numeric: bool = False) -> Column:
    """Remove stop tokens (exact match), optionally also tokens starting with a digit; order kept."""
    stop_arr = F.array(*[F.lit(s) for s in stop])

    def keep(x: Column) -> Column:
        k = ~F.array_contains(stop_arr, x)
        if drop_numeric:
            k = k & ~x.rlike(r"\A[0-9]")
        return k

    return F.filter(col_of(tokens), keep)
