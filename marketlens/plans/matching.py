"""Demand against supply: match in-demand terms to catalogue courses and rate the gaps.

Terms are the top titles, specializations and skills of the prepared
postings; courses come from the catalogue job.  Both sides are normalized
(stems and dictionary forms) and compared by token-set similarity.  The
rating shows where training supply falls short of demand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import presets
from marketlens.functions.columns import round_half_up_step
from marketlens.functions.text import drop_stop_tokens, stop_words, tokenize
from marketlens.operators import matching as M
from marketlens.operators import reshape as R
from marketlens.plans import catalogue, postings
from marketlens.sources.store import fresh_path, materialize, stage_dir, work_dir
from marketlens.session import ship_package
from marketlens.sources.files import append_snapshot
from marketlens.sources.tables import read_table
from marketlens.sources.writers import write_delimited

TERM = ["name_type", "position", "name", "counts"]
BAND_COLUMNS = ["iqr_05", "iqr_10", "iqr_15", "iqr_20"]

#: Input tables that demand terms, course texts and their normal forms come from.
MATCHED_TABLES = ["postings_raw", "taxonomy", "web_pages", "lemma_lexicon"]


def demand(spark: SparkSession, root: str) -> DataFrame:
    """The ranked demand terms."""
    return postings.demand_terms(spark, root)


def texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct demand term and course section and title."""
    courses = catalogue.flagged_courses(spark, root)
    names = demand(spark, root).select(F.col("name").alias("text"))
    return names.unionByName(courses.select(F.col("partition").alias("text"))).unionByName(
        courses.select(F.col("course_title").alias("text"))).distinct()


def term_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tokens of every demand term and course text."""
    return texts(spark, root).select("text", tokenize("text").alias("tokens"))


def stop_token_removal(spark: SparkSession, root: str, drop_numeric: bool = False) -> DataFrame:
    """Token lists without Russian stop words and ``nan``."""
    tok = term_tokenize(spark, root)
    return tok.select("text", drop_stop_tokens("tokens", stop_words(), drop_numeric).alias("tokens"))


def term_stems(spark: SparkSession, root: str) -> DataFrame:
    """Each text's tokens stemmed, stop stems dropped, first occurrences joined by spaces."""
    tok = term_tokenize(spark, root)
    return M.normalize_tokens(tok, "text", "tokens", M.stem_vocabulary(tok, "tokens"), stop_words(), "stem")


def term_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """Each text's tokens replaced by lexicon lemmas, stop lemmas dropped, joined by spaces."""
    tok = term_tokenize(spark, root)
    vocab = M.lemma_vocabulary(read_table(spark, root, "lemma_lexicon"))
    return M.normalize_tokens(tok, "text", "tokens", vocab, stop_words(), "lemma")


def normalized_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text, stem and lemma of every demand term and course text (stored stage)."""

    def build() -> DataFrame:
        tok = term_tokenize(spark, root)
        lexicon = M.lemma_vocabulary(read_table(spark, root, "lemma_lexicon"))
        return M.normalize_both(tok, "text", "tokens", M.stem_vocabulary(tok, "tokens"), lexicon, stop_words())

    return materialize(spark, stage_dir(spark, root, "normalized_texts", MATCHED_TABLES), build)


def similarity_join(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    """Demand terms paired with course titles of similarity at least ``threshold``."""
    patterns = demand(spark, root).select(F.col("name").alias("pattern"))
    titles = catalogue.flagged_courses(spark, root).select(F.col("course_title").alias("text"))
    return M.similarity_join(patterns, titles.filter(F.col("text").isNotNull()), "pattern", "text", threshold)


def similarity_join_blocked(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    """Approximate pairing of terms and course titles that share a word."""
    patterns = demand(spark, root).select(F.col("name").alias("pattern"))
    titles = catalogue.flagged_courses(spark, root).select(F.col("course_title").alias("text"))
    return M.blocked_similarity_join(patterns, titles.filter(F.col("text").isNotNull()), "pattern", "text", threshold)


def _normalized(df: DataFrame, norm: DataFrame, col: str, prefix: str) -> DataFrame:
    n = norm.select(F.col("text").alias(col), F.col("stem").alias(f"{prefix}_stem"),
                    F.col("lemma").alias(f"{prefix}_lemma"))
    return df.join(n, col, "left").withColumn(
        f"{prefix}_stem", F.coalesce(f"{prefix}_stem", F.lit(""))).withColumn(
        f"{prefix}_lemma", F.coalesce(f"{prefix}_lemma", F.lit("")))


_SCORES = (("t_stem", "p_stem", "sp"), ("t_stem", "c_stem", "st"), ("t_lemma", "p_lemma", "lp"),
           ("t_lemma", "c_lemma", "lt"))


def _with_words(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.withColumn(f"_w_{c}", M.sim_tokens(c))
    return df


def _field_matches(terms: DataFrame, values: DataFrame, field: str, prefix: str, threshold: float) -> DataFrame:
    """(term, field value) pairs whose stem and lemma scores average at least ``threshold``.

    Distinct field values are scored, not course rows.  A mean of
    ``threshold`` needs both scores to reach ``2 * threshold - 100``, so pairs
    come from an index of stems for that score; those whose native upper
    bounds miss it are dropped before the Arrow UDF.
    """
    spark = terms.sparkSession
    ship_package(spark)
    floor = 2 * threshold - 100 - 0.5
    values = _with_words(values, [f"{prefix}_stem", f"{prefix}_lemma"])
    near = M.similar_candidates(terms, values, "t_stem", f"{prefix}_stem", 2 * threshold - 100)
    pairs = near.join(terms, "t_stem").join(values, f"{prefix}_stem")
    ub_s = M.score_upper_bound_tokens(F.col("_w_t_stem"), F.col(f"_w_{prefix}_stem"))
    ub_l = M.score_upper_bound_tokens(F.col("_w_t_lemma"), F.col(f"_w_{prefix}_lemma"))
    pairs = pairs.filter((ub_s >= floor) & (ub_l >= floor))
    scored = pairs.withColumn("_s", M.multi_score_udf(2)(F.col("t_stem"), F.col(f"{prefix}_stem"),
                                                           F.col("t_lemma"), F.col(f"{prefix}_lemma")))
    mean = (F.col("_s.s0") + F.col("_s.s1")) / 2
    return scored.filter(mean >= threshold).select("name", field)


def score_terms_against_courses(terms: DataFrame, courses: DataFrame, norm: DataFrame,
                                threshold: float = 95.0) -> DataFrame:
    """The four similarity scores of every (term, section, title) that matches by section or title.

    Candidates are found on distinct
    sections and distinct titles separately; only the matched
    (term, section, title) combinations get all four scores.
    """
    ship_package(terms.sparkSession)
    terms = _with_words(terms, ["t_stem", "t_lemma"])
    parts = _normalized(courses.select("partition").distinct(), norm, "partition", "p")
    titles = _normalized(courses.select("course_title").distinct(), norm, "course_title", "c")
    by_part = _field_matches(terms, parts, "partition", "p", threshold)
    by_title = _field_matches(terms, titles, "course_title", "c", threshold)
    combos = courses.select("partition", "course_title").distinct()
    hits = combos.join(by_part, "partition").select("name", "partition", "course_title").unionByName(
        combos.join(by_title, "course_title").select("name", "partition", "course_title")).distinct()
    hits = hits.join(terms.drop("_w_t_stem", "_w_t_lemma"), "name")
    hits = _normalized(_normalized(hits, norm, "partition", "p"), norm, "course_title", "c")
    args = [F.col(c) for left, right, _ in _SCORES for c in (left, right)]
    scored = hits.withColumn("_s", M.multi_score_udf(len(_SCORES))(*args))
    for i, (_, _, out) in enumerate(_SCORES):
        scored = scored.withColumn(out, F.col(f"_s.s{i}"))
    scored = scored.drop("_s")
    scored = scored.withColumn("partition_ratio", (F.col("sp") + F.col("lp")) / 2).withColumn(
        "title_ratio", (F.col("st") + F.col("lt")) / 2)
    return scored.filter((F.col("partition_ratio") >= threshold) | (F.col("title_ratio") >= threshold))


def matching_pairs(spark: SparkSession, root: str, threshold: float = 95.0) -> DataFrame:
    """All matching (term, course row) pairs with their four scores and price-band flags (stored stage)."""

    def build() -> DataFrame:
        norm = normalized_texts(spark, root)
        terms = _normalized(demand(spark, root), norm, "name", "t")
        courses = catalogue.flagged_courses(spark, root)
        scored = score_terms_against_courses(terms, courses, norm, threshold)
        scored = scored.withColumn(
            "all_ratio", F.bround((F.col("sp") + F.col("st") + F.col("lp") + F.col("lt")) / 4, 1))
        keys = scored.select(*TERM, F.col("partition").alias("_kp"), F.col("course_title").alias("_kt"),
                             "partition_ratio", "title_ratio", "all_ratio")
        cond = F.col("partition").eqNullSafe(F.col("_kp")) & F.col("course_title").eqNullSafe(F.col("_kt"))
        rows = keys.join(courses, cond).select(
            *TERM, *courses.columns, "partition_ratio", "title_ratio", "all_ratio")
        return with_price_bands(rows)

    return materialize(spark, stage_dir(spark, root, "matching_pairs", MATCHED_TABLES), build)


def with_price_bands(pairs: DataFrame, qs=presets.PRICE_BAND_QUANTILES) -> DataFrame:
    """0/1 flags for ``Q(q) <= price <= Q(1 - q)`` within each term's matched prices."""
    probs = [p for q in qs for p in (q, 1 - q)]
    bounds = pairs.groupBy("name_type", "position").agg(
        F.percentile(F.col("price").cast("double"), F.array(*[F.lit(p) for p in probs])).alias("_q"))
    out = pairs.join(bounds, ["name_type", "position"])
    for i, col in enumerate(BAND_COLUMNS):
        lo, hi = F.get("_q", 2 * i), F.get("_q", 2 * i + 1)
        out = out.withColumn(col, ((F.col("price") >= lo) & (F.col("price") <= hi)).cast("int"))
    return out.drop("_q")


MATCH_COLUMNS = [*TERM, "course_id", "category", "partition", "course_title", "duration", "price", "school",
                 "top_school", "all_ratio", *BAND_COLUMNS]


def matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per matched (term, course), plus one NULL row per unmatched term."""
    pairs = matching_pairs(spark, root)
    best = M.keep_best(pairs, ["name_type", "position", "course_id"], [
        F.col("all_ratio").desc(), F.col("partition_ratio").desc(), F.col("title_ratio").desc(),
        F.col("category").asc_nulls_last(), F.col("partition").asc_nulls_last(),
    ])
    best = best.withColumn("school", F.replace(F.col("school"), F.lit("&amp;"), F.lit("&")))
    terms = demand(spark, root)
    unmatched = terms.join(best.select("name_type", "position").distinct(), ["name_type", "position"], "left_anti")
    nulls = unmatched.select(*TERM, *[F.lit(None).cast(best.schema[c].dataType).alias(c) for c in MATCH_COLUMNS[4:]])
    return best.select(*MATCH_COLUMNS).unionByName(nulls)


def catalogue_matching(spark: SparkSession, root: str) -> DataFrame:
    """Courses matching each in-demand term, one row per course (one NULL row for an unmatched term)."""
    return matches(spark, root)


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Price-band flags of every matching (term, course row) pair."""
    return matching_pairs(spark, root).select("name_type", "position", "course_id", "partition", *BAND_COLUMNS)


def summarize_matches(m: DataFrame) -> DataFrame:
    """Per term: sorted course ids and median and mean duration and price, over all and top schools."""

    def measure(col: str, top: bool, kind: str):
        cond = F.col(col) > 0
        if top:
            cond = cond & F.col("top_school")
        v = F.when(cond, F.col(col).cast("double"))
        agg = F.median(v) if kind == "median" else F.avg(v)
        return F.bround(agg, 1) if col == "duration" else round_half_up_step(agg, 100)

    aggs = [F.array_sort(F.collect_set("course_id")).alias("course_ids")]
    for col in ("duration", "price"):
        for top in (False, True):
            for kind in ("median", "mean"):
                aggs.append(measure(col, top, kind).alias(f"{'top' if top else 'all'}_{col}_{kind}"))
    return m.groupBy(*TERM).agg(*aggs)


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Matched course ids and duration and price measures per demand term."""
    summary = summarize_matches(matches(spark, root))
    write_delimited(summary.withColumn("course_ids", F.array_join(F.col("course_ids").cast("array<string>"), ",")),
                    fresh_path(spark, root, "exports/match_summary"))
    return summary


def rate_gaps(m: DataFrame) -> DataFrame:
    """Share of demand over share of matching courses per term, within each term type."""
    per = m.groupBy(*TERM).agg(F.count("course_id").alias("courses"))
    w = Window.partitionBy("name_type")
    per = per.withColumn("total_search", F.sum("counts").over(w)).withColumn(
        "total_courses", F.sum("courses").over(w))
    ss = F.try_divide(F.col("counts") * 100.0, F.col("total_search"))
    sc = F.try_divide(F.col("courses") * 100.0, F.col("total_courses"))
    rating = (
        F.when(ss.isNull() | sc.isNull(), F.lit(None).cast("double"))
        .when(sc == 0, F.when(ss > 0, F.lit(0.0)))
        .otherwise(ss / sc / F.col("position") * 10)
    )
    out = per.select(*TERM, "courses", "total_search", "total_courses", F.bround(ss, 1).alias("share_search"),
                     F.bround(sc, 1).alias("share_courses"), F.bround(rating, 1).alias("rating"))
    return out.orderBy(F.col("rating").desc_nulls_last(), "name_type", "position")


def gap_rating(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: rate each in-demand term by demand share over course share.

    Writes the match table, the summary and the rating as ``;``-separated files.
    """
    base = fresh_path(spark, root, "exports/gap_rating")
    # The match table is computed once; the three exports read it.
    matches(spark, root).write.parquet(f"{base}/match_table")
    m = spark.read.parquet(f"{base}/match_table")
    write_delimited(m, f"{base}/matches")
    write_delimited(summarize_matches(m).withColumn("course_ids", F.array_join(F.col("course_ids").cast("array<string>"), ",")),
                    f"{base}/summary")
    rating = rate_gaps(m)
    write_delimited(rating, f"{base}/rating")
    return rating


# ----------------------------------------------------------------- term snapshot counts


def _tree_members(taxonomy: DataFrame) -> DataFrame:
    """(search, term, member) pairs: a category stands for itself and its children."""
    kids = taxonomy.select("kind", F.col("id").alias("cat"), F.explode("children.id").alias("child"))
    rows = (
        taxonomy.select("kind", F.col("id").alias("term"), F.col("id").alias("member"))
        .unionByName(kids.select("kind", F.col("cat").alias("term"), F.col("child").alias("member")))
        .unionByName(kids.select("kind", F.col("child").alias("term"), F.col("child").alias("member")))
    )
    return rows.select(F.col("kind").alias("search"), "term", "member").distinct()


#: Slots of the index that finds terms by a code or word.
TERM_SLOTS = 4096


def _slot(search: Column, key: Column) -> Column:
    return F.pmod(F.xxhash64(search, key), F.lit(TERM_SLOTS)).cast("int")


def term_index(members: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row whose column ``index`` lists, slot by slot, the terms that a posting's codes and words may belong to.

    A category is found by its own code and those of its children, a text
    pattern by the longest word of each alternative; ``words`` are all words that
    the posting's title must hold.  The size follows the taxonomy and the list
    of patterns, not the postings.
    """
    codes = members.select("search", F.col("member").alias("key"), "term", F.array().cast("array<string>").alias("words"))
    alternatives = patterns.select(F.col("pattern").alias("term"), F.explode("alternatives").alias("text"))
    alternatives = alternatives.select("term", F.array_distinct(tokenize("text")).alias("words")).filter(F.size("words") > 0)
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    entries = codes.unionByName(alternatives.select(F.lit("text").alias("search"), longest.alias("key"), "term", "words"))
    slots = entries.groupBy(_slot(F.col("search"), F.col("key")).alias("slot")).agg(
        F.collect_list(F.struct("search", "key", "term", "words")).alias("entries"))
    every = members.sparkSession.range(TERM_SLOTS).select(F.col("id").cast("int").alias("slot"))
    filled = every.join(slots, "slot", "left").agg(F.array_sort(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
    return filled.select(F.col("slots.entries").alias("index"))


def term_counts(prepared: DataFrame, taxonomy: DataFrame, patterns: DataFrame) -> DataFrame:
    """Postings per taxonomy code and per text pattern; terms without postings count 0.

    ``prepared`` has one row for each posting.  Each row looks up its own terms
    and names each once, so plain counts are all that is shuffled.
    """
    members = _tree_members(taxonomy)

    def keys(search: str, values: Column) -> Column:
        pairs = F.transform(values, lambda v: F.struct(F.lit(search).alias("search"), v.alias("key")))
        return F.coalesce(pairs, F.array().cast("array<struct<search:string,key:string>>"))

    rows = prepared.select(
        F.coalesce(tokenize("name"), F.array().cast("array<string>")).alias("words"), "specializations_id",
        F.array(F.col("professional_roles_id").cast("string")).alias("roles"))
    rows = rows.select("words", F.concat(
        keys("specialization", F.col("specializations_id")), keys("professional_role", F.col("roles")),
        keys("text", F.array_distinct("words"))).alias("keys"))

    def entries_of(k: Column) -> Column:
        slot = F.get("index", _slot(k["search"], k["key"]))
        return F.filter(slot, lambda e: (e["search"] == k["search"]) & (e["key"] == k["key"])
                        & (F.size(F.array_except(e["words"], F.col("words"))) == 0))

    found = F.flatten(F.array_compact(F.transform("keys", entries_of)))
    terms_of = F.array_distinct(F.transform(found, lambda e: F.struct(e["search"].alias("search"), e["term"].alias("term"))))
    indexed = rows.crossJoin(F.broadcast(term_index(members, patterns)))  # one row
    counted = indexed.select(F.inline(terms_of)).groupBy("search", "term").agg(F.count("*").alias("counts"))
    terms = members.select("search", "term").distinct().unionByName(
        patterns.select(F.lit("text").alias("search"), F.col("pattern").alias("term")).distinct())
    return terms.join(counted, ["search", "term"], "left").select(
        "search", "term", F.coalesce("counts", F.lit(0).cast("bigint")).alias("counts"))


def posting_term_counts(spark: SparkSession, root: str, taken_at: dt.datetime | None = None) -> DataFrame:
    """Prepared postings counted per specialization, role and text pattern, as a dated snapshot.

    The snapshot is appended below the working folder, ordered by count and
    then term, both descending.
    """
    prepared = postings.prepared_postings(spark, root)
    pats = R.build_patterns(read_table(spark, root, "search_patterns"))
    counts = term_counts(prepared, read_table(spark, root, "taxonomy"), pats)
    # The time is read once, so that the stored and the returned rows carry the same one.
    taken_at = taken_at or spark.range(1).select(F.localtimestamp()).first()[0].replace(microsecond=0)
    snap = counts.select(F.lit(str(taken_at)).cast("timestamp_ntz").alias("taken_at"), "search", "term", "counts")
    append_snapshot(snap, work_dir(spark, root, "snapshots/postings"), [F.col("counts").desc(), F.col("term").desc()])
    return snap
