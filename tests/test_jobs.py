"""Invariants of the jobs over the smallest tables and over the copy with nulls and repeated rows."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import postings as P
from marketlens.plans import dynamics, matching, postings
from marketlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_master_has_one_row_per_valid_id_whatever_the_partitioning(spark, root):
    master = postings.master_postings(spark, root)
    assert master.count() == master.select("id").distinct().count()
    rows = postings.shard_rows(spark, root)
    again = P.consolidate_postings(rows.repartition(7, "shard"))
    assert sorted(again.collect()) == sorted(P.consolidate_postings(rows.repartition(3)).collect())


def test_prepared_ids_come_from_the_master(spark, root):
    prepared = postings.prepared_postings(spark, root)
    master = postings.master_postings(spark, root)
    assert prepared.join(master, "id", "left_anti").count() == 0
    assert prepared.count() == prepared.select("id").distinct().count()


def test_gap_fill_keeps_observations_and_fills_exactly_the_missing_days(spark, root):
    filled = dynamics.daily_count_gap_fill(spark, root)
    daily = dynamics.snapshot_load(spark, root).select(*filled.columns[:5], F.col("counts").alias("c0"))
    observed = filled.filter(~F.col("filled")).join(daily, filled.columns[:5])
    assert observed.filter(~F.col("counts").eqNullSafe(F.col("c0"))).count() == 0
    assert observed.count() == daily.count()
    missing = dynamics.missing_snapshot_days(spark, root)
    assert filled.filter("filled").count() == missing.count()


def test_shares_sum_to_100(spark, root):
    shares = postings.experience_shares_by_title(spark, root).groupBy("title").agg(F.sum("share_pct").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 100) > 1e-6).count() == 0
    profile = postings.title_skill_profile(spark, root).groupBy("title").agg(F.sum("share_pct").alias("s"))
    assert profile.filter(F.abs(F.col("s") - 100) > 1e-6).count() == 0


def test_gap_rating_has_every_demand_term(spark, root):
    rating = matching.gap_rating(spark, root)
    demand = matching.demand(spark, root)
    assert rating.count() == demand.count()
    assert rating.join(demand, ["name_type", "position"], "left_anti").count() == 0
    m = matching.catalogue_matching(spark, root)
    assert m.count() == m.select("name_type", "position", "course_id").distinct().count()


def test_raw_rows_are_not_lost_by_decoding(spark, root):
    raw = read_table(spark, root, "postings_raw")
    assert postings.decode_nested_fields(spark, root).count() == raw.count()
    assert postings.blank_cells_to_null(spark, root).count() == raw.count()


def _literal(text):
    import ast

    if text is None:
        return None
    t = text.strip()
    if not ((t.startswith("{") and t.endswith("}")) or (t.startswith("[") and t.endswith("]"))):
        return None
    try:
        return ast.literal_eval(t)
    except (ValueError, SyntaxError):
        return None


def test_decoder_agrees_with_python_literals(spark, root):
    raw = read_table(spark, root, "postings_raw").select("salary", "key_skills", "employer").withColumn(
        "rid", F.monotonically_increasing_id())
    pairs = P.decode_nested(raw, ["salary", "key_skills", "employer"]).join(
        raw.select("rid", *[F.col(c).alias(f"src_{c}") for c in ("salary", "key_skills", "employer")]), "rid")
    for row in pairs.collect():
        got = row
        src = {c: row[f"src_{c}"] for c in ("salary", "key_skills", "employer")}
        sal = _literal(src["salary"])
        if sal is None:
            assert got["salary"] is None
        else:
            assert (got["salary"]["from"], got["salary"]["to"], got["salary"]["gross"]) == (
                sal.get("from"), sal.get("to"), sal.get("gross"))
        skills = _literal(src["key_skills"])
        assert (None if skills is None else [s.get("name") for s in skills]) == (
            None if got["key_skills"] is None else [s["name"] for s in got["key_skills"]])
        emp = _literal(src["employer"])
        assert (None if emp is None else emp.get("name")) == (None if got["employer"] is None else got["employer"]["name"])


def test_pruned_matching_equals_scoring_every_pair(spark, root):
    """The pruned catalogue matching finds exactly the pairs that scoring all pairs finds."""
    from marketlens.operators.matching import token_set_score

    norm = {r["text"]: (r["stem"], r["lemma"]) for r in matching.normalized_texts(spark, root).collect()}
    terms = matching.demand(spark, root).collect()
    courses = matching.catalogue.flagged_courses(spark, root).select("partition", "course_title").distinct().collect()
    want = set()
    for t in terms:
        ts, tl = norm.get(t["name"], ("", ""))
        for c in courses:
            ps, pl = norm.get(c["partition"], ("", "")) if c["partition"] is not None else ("", "")
            cs, cl = norm.get(c["course_title"], ("", "")) if c["course_title"] is not None else ("", "")
            part = (token_set_score(ts, ps) + token_set_score(tl, pl)) / 2
            title = (token_set_score(ts, cs) + token_set_score(tl, cl)) / 2
            if part >= 95 or title >= 95:
                want.add((t["name_type"], t["position"], c["partition"], c["course_title"]))
    got = {(r["name_type"], r["position"], r["partition"], r["course_title"])
           for r in matching.matching_pairs(spark, root).collect()}
    assert got == want


def _box(values):
    import numpy as np

    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    return len(values), q1, med, q3, min(inside), max(inside), len(values) - len(inside)


def test_chart_tables_match_pandas(spark, root):
    pdf = postings.prepared_postings(spark, root).select(
        "name_part1", "area_name", "salary_min", "published_at").toPandas()
    top_titles = pdf["name_part1"].dropna().value_counts()
    top_titles = sorted(top_titles.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    titles = {t for t, _ in top_titles}
    got = {r["title"]: tuple(r)[1:] for r in postings.salary_box_by_title(spark, root).collect()}
    sal = pdf[pdf["salary_min"].notna()]
    for t in titles:
        vals = list(sal[sal["name_part1"] == t]["salary_min"])
        if vals:
            want = _box(vals)
            assert got[t][0] == want[0] and all(abs(a - b) < 1e-6 for a, b in zip(got[t][1:], want[1:]))
    wd = {r["weekday"]: r["n"] for r in postings.salary_box_by_weekday(spark, root).collect()}
    assert wd == sal.groupby(sal["published_at"].dt.weekday).size().to_dict()
    shares = postings.title_shares_by_region(spark, root).toPandas()
    if len(shares):
        assert (shares.groupby("area_name")["share_pct"].sum() - 100).abs().max() < 1e-6
        assert set(shares["title"]) <= titles


def test_term_counts_match_a_direct_count(spark, root):
    from marketlens.functions.text import tokenize

    prepared = postings.prepared_postings(spark, root)
    rows = prepared.select("id", "specializations_id", "professional_roles_id",
                           tokenize("name").alias("words")).collect()
    tax = read_table(spark, root, "taxonomy").collect()
    pats = matching.R.build_patterns(read_table(spark, root, "search_patterns"))
    pats = pats.select("pattern", F.transform("alternatives", lambda a: tokenize(a)).alias("alts")).collect()
    want = {}
    for t in tax:
        kids = [c["id"] for c in (t["children"] or [])]
        terms = [(t["id"], set(kids) | {t["id"]})] + [(k, {k}) for k in kids]
        for term, members in terms:
            ids = set()
            for r in rows:
                tags = set(r["specializations_id"] or []) if t["kind"] == "specialization" else (
                    {str(r["professional_roles_id"])} if r["professional_roles_id"] is not None else set())
                if tags & members:
                    ids.add(r["id"])
            want[(t["kind"], term)] = max(want.get((t["kind"], term), 0), len(ids))
    for p in pats:
        alts = [set(a) for a in p["alts"] if a]
        want[("text", p["pattern"])] = sum(1 for r in rows if any(a <= set(r["words"] or []) for a in alts))
    got = {(r["search"], r["term"]): r["counts"]
           for r in matching.term_counts(prepared, read_table(spark, root, "taxonomy"),
                                         matching.R.build_patterns(read_table(spark, root, "search_patterns"))).collect()}
    assert got == want
