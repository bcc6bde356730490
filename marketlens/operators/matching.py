"""Fuzzy matching of demand terms to course texts.

Normalization (stems, lemmas) is computed once per distinct token and joined
back, so Python work follows the vocabulary, not the corpus.  The token-set
similarity is split into parts: the intersection-based ratios depend only on
lengths and are native expressions; only the ratio of the two full token
strings needs a longest common subsequence, computed by a pandas UDF on the
pairs that a native length bound cannot rule out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from marketlens.functions.columns import col_of
from marketlens.functions.snowball import stem
from marketlens.functions.text import drop_stop_tokens
from marketlens.session import ship_package


# ----------------------------------------------------------------- normalization


@F.pandas_udf(StringType())
def _stem_udf(words: pd.Series) -> pd.Series:
    return words.map(lambda w: stem(w) if w is not None else None)


def normalize_tokens(texts: DataFrame, text: str, tokens: str, vocabulary: DataFrame, stop: list[str],
                     out: str) -> DataFrame:
    """Map each token through ``vocabulary(token, form)``, drop stop forms, keep first occurrences, join.

    Unknown tokens keep their surface form.
    """
    exploded = texts.select(text, F.posexplode(tokens).alias("_pos", "token"))
    mapped = exploded.join(vocabulary, "token", "left").withColumn("form", F.coalesce("form", "token"))
    ordered = mapped.groupBy(text).agg(F.sort_array(F.collect_list(F.struct("_pos", "form"))).alias("_f"))
    forms = F.array_distinct(drop_stop_tokens(F.transform("_f", lambda s: s["form"]), stop))
    normalized = ordered.select(text, F.array_join(forms, " ").alias(out))
    # Texts with no tokens (or NULL tokens) give ''.
    return texts.select(text).join(normalized, text, "left").select(text, F.coalesce(out, F.lit("")).alias(out))


def normalize_both(texts: DataFrame, text: str, tokens: str, stems: DataFrame, lemmas: DataFrame,
                   stop: list[str]) -> DataFrame:
    """Stem and lemma strings of every text in one pass over its tokens (see :func:`normalize_tokens`)."""
    exploded = texts.select(text, F.posexplode(tokens).alias("_pos", "token"))
    mapped = (
        exploded.join(stems.withColumnRenamed("form", "_stem"), "token", "left")
        .join(lemmas.withColumnRenamed("form", "_lemma"), "token", "left")
        .select(text, "_pos", F.coalesce("_stem", "token").alias("_stem"), F.coalesce("_lemma", "token").alias("_lemma"))
    )
    ordered = mapped.groupBy(text).agg(F.sort_array(F.collect_list(F.struct("_pos", "_stem", "_lemma"))).alias("_f"))

    def joined(field: str):
        return F.array_join(F.array_distinct(drop_stop_tokens(F.transform("_f", lambda s: s[field]), stop)), " ")

    normalized = ordered.select(text, joined("_stem").alias("stem"), joined("_lemma").alias("lemma"))
    return texts.select(text).join(normalized, text, "left").select(
        text, F.coalesce("stem", F.lit("")).alias("stem"), F.coalesce("lemma", F.lit("")).alias("lemma"))


def stem_vocabulary(texts: DataFrame, tokens: str) -> DataFrame:
    """Distinct tokens with their Snowball stems."""
    ship_package(texts.sparkSession)
    vocab = texts.select(F.explode(tokens).alias("token")).distinct()
    return vocab.select("token", _stem_udf("token").alias("form"))


def lemma_vocabulary(lexicon: DataFrame) -> DataFrame:
    """The lexicon as a (token, form) vocabulary."""
    return lexicon.select("token", F.col("lemma").alias("form"))


# ----------------------------------------------------------------- similarity


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    """``round(200 * LCS / (len a + len b))``, half to even; 0 for two empty strings."""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return float(round(200.0 * lcs_length(a, b) / total))


@F.pandas_udf(DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x or "", y or "") for x, y in zip(a, b)], dtype="float64")


def sim_tokens(c: str | Column) -> Column:
    """Lower-cased distinct words, sorted; every non-letter, non-digit is a separator."""
    cleaned = F.regexp_replace(F.lower(col_of(c)), r"[^\p{L}\p{N}]", " ")
    return F.array_sort(F.array_distinct(F.filter(F.split(cleaned, " "), lambda x: x != "")))


def _native_ratio(la: Column, lb: Column, common: Column) -> Column:
    total = la + lb
    return F.when(total == 0, F.lit(0.0)).otherwise(F.bround(F.lit(200.0) * common / total, 0))


def with_similarity_parts(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add the token-set parts: ``_I``, ``_A``, ``_B``, the two native ratios and the LCS bound."""
    tl, tr = sim_tokens(left), sim_tokens(right)
    p = pairs.withColumn("_tl", tl).withColumn("_tr", tr)
    inter = F.array_intersect("_tl", "_tr")
    p = p.withColumn("_I", F.array_join(F.array_sort(inter), " "))
    p = p.withColumn("_A", F.trim(F.concat_ws(" ", "_I", F.array_join(F.array_sort(F.array_except("_tl", "_tr")), " "))))
    p = p.withColumn("_B", F.trim(F.concat_ws(" ", "_I", F.array_join(F.array_sort(F.array_except("_tr", "_tl")), " "))))
    li, la, lb = F.length("_I"), F.length("_A"), F.length("_B")
    # I is a prefix of A and of B, so those ratios need no LCS.
    p = p.withColumn("_rIA", _native_ratio(li, la, li)).withColumn("_rIB", _native_ratio(li, lb, li))
    p = p.withColumn("_bound", _native_ratio(la, lb, F.least(la, lb)))
    p = p.withColumn("_empty", (F.size("_tl") == 0) | (F.size("_tr") == 0))

    def words(c: str) -> Column:
        return F.size(F.filter(F.split(c, r"(?U)\s+"), lambda x: x != ""))

    return p.withColumn("_penalty", (words(right) == 1) & (words(left) > 1))


def finish_score(p: DataFrame, r_ab: Column) -> Column:
    """Final score from the parts: the best ratio, 0 for an empty side, halved for the one-word case."""
    best = F.greatest(F.col("_rIA"), F.col("_rIB"), r_ab)
    best = F.when(F.col("_empty"), F.lit(0.0)).otherwise(best)
    return F.when(F.col("_penalty") & (best == 100.0), best / 2).otherwise(best)


def score_pairs(pairs: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Token-set similarity of every pair (0 to 100)."""
    ship_package(pairs.sparkSession)
    p = with_similarity_parts(pairs, left, right)
    p = p.withColumn(out, finish_score(p, _ratio_udf("_A", "_B")))
    return p.drop(*[c for c in p.columns if c.startswith("_") and c not in pairs.columns])


def _index_keys(texts: DataFrame, col: str, cut: float, words_route: str, probes_route: str, out: str) -> DataFrame:
    """Keys of each text (route, key), of which a similar text on the other side must share one.

    Each row also has the text's words, length and pieces, and the fewest
    pieces that a text alike as a string must share with it.

    A pair whose rounded similarity can reach ``cut`` falls under one of three cases:

    * The common words fill nearly all of one side.  Then they include one of
      that side's longest words, taken until their length exceeds what may be missing.
    * Both sides are alike as character strings.  Then few of the two-character
      pieces of a side's words are missing from the other.  Of all pieces in
      hash order, the first ones, one more than may be missing, are shared.  Where
      all pieces may be missing, the last key is ``*``, which all such texts share.
    """
    share = cut / (200 - cut)  # the shorter of two alike strings has at least this share of the longer's length
    steep = 1 - 3 * cut / 200
    lost = 1 + steep * (1 + (share if steep < 0 else 1 / share))
    words = F.col("_words")
    length = F.aggregate(words, F.lit(-1), lambda n, w: n + F.length(w) + 1)
    longest = F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w"))))
    start = F.struct(F.lit(0).alias("n"), F.array().cast("array<string>").alias("w"))
    enough = (1 - share) * F.col("_length")
    probes = F.aggregate(
        longest, start,
        lambda s, x: F.when(s["n"] > enough, s).otherwise(F.struct((s["n"] - x["n"] + 1).alias("n"), F.concat(s["w"], F.array(x["w"])).alias("w"))))["w"]
    cut_up = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 1, F.lit(1))), lambda i: F.substring(w, i, F.lit(2))))
    pieces = F.filter(F.array_distinct(F.flatten(cut_up)), lambda g: F.length(g) == 2)
    ordered = F.transform(F.array_sort(F.transform(pieces, lambda g: F.struct(F.xxhash64(g).alias("h"), g.alias("g")))), lambda s: s["g"])
    missing = F.floor(F.lit(lost) * F.col("_length") + 1e-6).cast("int")
    first = F.slice(F.concat("_pieces", F.array(F.lit("*"))), 1, missing + 1)

    def keys(route: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(route).alias("route"), v.alias("key")))

    return (
        texts.select(col, sim_tokens(col).alias("_words")).where("size(_words) > 0").withColumns({"_length": length, "_pieces": ordered})
        .withColumns({"_fewest": F.size("_pieces") - missing, "_k": F.explode(F.concat(keys(words_route, words), keys(probes_route, probes), keys("pieces", first)))})
        .select(F.struct(F.col(col).alias("text"), "_words", "_length", "_pieces", "_fewest").alias(out), "_k.route", "_k.key")
    )


def similar_candidates(left: DataFrame, right: DataFrame, left_col: str, right_col: str, threshold: float) -> DataFrame:
    """Distinct pairs of texts that include every pair whose similarity reaches ``threshold``.

    Pairs meet in an index of words and two-character pieces, so most are never
    formed.  Those that meet must share enough words or pieces.  The lower the threshold, the more pairs remain; below about 67
    short texts, and in the end all, share a key.
    """
    cut = threshold - 0.5  # similarities are rounded
    probes = _index_keys(left.select(left_col).distinct(), left_col, cut, "left words", "right words", "l")
    index = _index_keys(right.select(right_col).distinct(), right_col, cut, "right words", "left words", "r")
    share = cut / (200 - cut) - 1e-9
    common = F.aggregate(F.array_intersect("l._words", "r._words"), F.lit(-1), lambda n, w: n + F.length(w) + 1)
    alike = (F.least("l._length", "r._length") >= share * F.greatest("l._length", "r._length")) & (
        F.size(F.array_intersect("l._pieces", "r._pieces")) >= F.greatest("l._fewest", "r._fewest"))
    enough = F.when(F.col("route") == "pieces", alike).otherwise(common >= share * F.least("l._length", "r._length"))
    return probes.join(index, ["route", "key"]).where(enough).select(F.col("l.text").alias(left_col), F.col("r.text").alias(right_col)).distinct()


def similarity_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                    threshold: float = 90.0, out: str = "score") -> DataFrame:
    """Pairs of ``left`` and ``right`` values whose similarity reaches ``threshold``.

    The result equals that of comparing every pair, but only those of
    :func:`similar_candidates` are formed.  Pairs whose native ratios and
    LCS length bound are all below the threshold are dropped before the UDF;
    the UDF itself runs only under a filter on those survivors.
    """
    ship_package(left.sparkSession)
    pairs = similar_candidates(left, right, left_col, right_col, threshold)
    p = with_similarity_parts(pairs, left_col, right_col)
    cut = threshold - 0.5
    native_ok = F.greatest("_rIA", "_rIB") >= cut
    p = p.filter(~F.col("_empty") & (native_ok | (F.col("_bound") >= cut)))
    # A Python UDF runs on every row it sees, so rows that cannot need the LCS
    # pass NULLs, which it scores as 0 without work.
    need = F.col("_bound") >= cut
    p = p.withColumn("_rAB", _ratio_udf(F.when(need, F.col("_A")), F.when(need, F.col("_B"))))
    p = p.withColumn(out, finish_score(p, F.col("_rAB"))).filter(F.col(out) >= threshold)
    return p.select(left_col, right_col, out)


def blocked_similarity_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                            threshold: float = 90.0, out: str = "score") -> DataFrame:
    """Approximate similarity join: only pairs that share at least one word are scored.

    Candidates come from an equi-join on words, so no pair without a common
    word is ever formed; near-identical single words that differ in spelling
    are missed by design.
    """
    lw = left.select(left_col).distinct().select(left_col, F.explode(sim_tokens(left_col)).alias("_w"))
    rw = right.select(right_col).distinct().select(right_col, F.explode(sim_tokens(right_col)).alias("_w"))
    cands = lw.join(rw, "_w").select(left_col, right_col).distinct()
    scored = score_pairs(cands, left_col, right_col, out)
    return scored.filter(F.col(out) >= threshold)


def keep_best(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """First row per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


# ----------------------------------------------------------------- one-pass scoring


def _words(s: str | None) -> list[str]:
    cleaned = "".join(ch if ch.isalnum() else " " for ch in (s or "").lower())
    return sorted(set(cleaned.split()))


def token_set_score(pattern: str | None, text: str | None) -> float:
    """Token-set similarity of two texts, 0 to 100 (the Python form of :func:`score_pairs`)."""
    a, b = _words(pattern), _words(text)
    if not a or not b:
        return 0.0
    sa, sb = set(a), set(b)
    inter = " ".join(sorted(sa & sb))
    left = " ".join([inter] + sorted(sa - sb)).strip()
    right = " ".join([inter] + sorted(sb - sa)).strip()
    best = max(ratio(inter, left), ratio(inter, right), ratio(left, right))
    if best == 100.0 and len((text or "").split()) == 1 and len((pattern or "").split()) > 1:
        best = best / 2
    return best


def score_upper_bound(left: str, right: str) -> Column:
    """A native upper bound of the similarity of two columns (0 when a side has no words)."""
    return score_upper_bound_tokens(sim_tokens(left), sim_tokens(right))


def score_upper_bound_tokens(tl: Column, tr: Column) -> Column:
    """:func:`score_upper_bound` from the two sides' sorted word arrays (see :func:`sim_tokens`)."""
    inter = F.array_join(F.array_sort(F.array_intersect(tl, tr)), " ")
    a = F.trim(F.concat_ws(" ", inter, F.array_join(F.array_sort(F.array_except(tl, tr)), " ")))
    b = F.trim(F.concat_ws(" ", inter, F.array_join(F.array_sort(F.array_except(tr, tl)), " ")))
    li, la, lb = F.length(inter), F.length(a), F.length(b)
    ub = F.greatest(_native_ratio(li, la, li), _native_ratio(li, lb, li), _native_ratio(la, lb, F.least(la, lb)))
    return F.when((F.size(tl) == 0) | (F.size(tr) == 0), F.lit(0.0)).otherwise(ub)


def multi_score_udf(n: int):
    """A pandas UDF scoring ``n`` (pattern, text) column pairs at once into a struct ``s0..s{n-1}``."""
    schema = ", ".join(f"s{i} double" for i in range(n))

    @F.pandas_udf(schema)
    def scores(*cols: pd.Series) -> pd.DataFrame:
        out = {}
        for i in range(n):
            out[f"s{i}"] = [token_set_score(p, t) for p, t in zip(cols[2 * i], cols[2 * i + 1])]
        return pd.DataFrame(out, dtype="float64")

    return scores
