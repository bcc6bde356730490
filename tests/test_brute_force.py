"""Jobs compared with direct Python versions of their rules over whole small tables."""

import ast
import datetime as dt
import json
import os
import re

import pytest

from marketlens import presets
from marketlens.plans import crawl, matching, postings
from marketlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def literal(text):
    if text is None:
        return None
    t = text.strip()
    if not ((t.startswith("{") and t.endswith("}")) or (t.startswith("[") and t.endswith("]"))):
        return None
    try:
        return ast.literal_eval(t)
    except (ValueError, SyntaxError):
        return None


def test_it_classification_recoding_and_facts(spark, root):
    prepared = {r["id"]: r for r in postings.prepared_postings(spark, root).collect()}
    tax = read_table(spark, root, "taxonomy").collect()
    it_kids = {c["id"] for t in tax if t["kind"] == "specialization" and t["id"] == "1" for c in t["children"] or []}
    members = it_kids | {"1"} | set(presets.IT_EXTRA_SPECIALIZATIONS)
    cat_of = {c["id"]: int(t["id"]) for t in tax if t["kind"] == "specialization" for c in t["children"] or []}

    def code(s):
        head, _, tail = s.partition(".")
        return int(head + (tail if len(tail) >= 3 else tail.rjust(3, "0") if tail else "000"))

    want_flags, want_codes, want_facts = {}, {}, []
    for pid, r in prepared.items():
        ids = r["specializations_id"]
        if ids is None:
            flag = False
        else:
            k = sum(1 for x in ids if x in members)
            flag = k >= len(ids) / 3 or k > 1
        want_flags[pid] = flag
        new = sorted({presets.IT_RECODE_MAP.get(x, x) for x in ids}) if flag and ids is not None else ids
        want_codes[pid] = new
        for s in new or []:
            if s in members:
                for skill in r["key_skills_name"] or []:
                    if skill is not None:
                        want_facts.append((pid, skill, code(s), cat_of.get(s, int(s.split(".")[0]))))
    got_flags = {r["id"]: r["is_it"] for r in postings.it_posting_classification(spark, root).collect()}
    got_codes = {r["id"]: r["specializations_id"] for r in postings.it_tag_recoding(spark, root).collect()}
    got_facts = sorted(tuple(r) for r in postings.skill_facts(spark, root).collect())
    assert got_flags == want_flags and got_codes == want_codes and got_facts == sorted(want_facts)


def test_demand_terms(spark, root):
    rows = postings.prepared_postings(spark, root).collect()
    counts = {"vacancy": {}, "specialization": {}, "key_skill": {}}
    for r in rows:
        if r["name_part1"] is not None:
            counts["vacancy"][r["name_part1"]] = counts["vacancy"].get(r["name_part1"], 0) + 1
        for col, kind in (("specializations_name", "specialization"), ("key_skills_name", "key_skill")):
            for v in r[col] or []:
                if v is not None:
                    counts[kind][v] = counts[kind].get(v, 0) + 1
    want = set()
    for kind, c in counts.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        for i, (term, n) in enumerate(top, 1):
            want.add((kind, i, term[:1].upper() + term[1:], n))
    assert {tuple(r) for r in postings.demand_terms(spark, root).collect()} == want


def test_backfill(spark, root):
    master = {r["id"]: r for r in postings.master_postings(spark, root).collect()}
    latest = {}
    for r in read_table(spark, root, "posting_responses").collect():
        key = (r["fetched_at"], r["body"])
        if r["posting_id"] not in latest or key > latest[r["posting_id"]][0]:
            latest[r["posting_id"]] = (key, r["body"])

    def label(body):
        try:
            obj = json.loads(body)
        except ValueError:
            return "invalid"
        if not isinstance(obj, dict):
            return "invalid"
        if obj.get("errors") is None:
            return "ok"
        return "not_found" if obj.get("description") is not None else "blocked"

    detail = presets.DETAIL_COLUMNS
    want = {}
    for pid, m in master.items():
        stub = all(m[c] is None for c in detail)
        body = latest.get(pid, (None, None))[1]
        lab = label(body) if body is not None else None
        if stub and lab == "not_found":
            continue
        if stub and lab == "ok":
            rec = json.loads(body)
            fields = {c: rec.get(c) for c in detail}
            desc = fields["description"]
            fields["description"] = re.sub(r"\s+", " ", desc).strip() if desc is not None else None
            enriched = True
        else:
            fields = {c: (literal(m[c]) if c != "description" else m[c]) for c in detail}
            enriched = False

        def names(v, key):
            return None if v is None else [x.get(key) for x in v]

        want[pid] = (enriched, (fields["employment"] or {}).get("name"), (fields["experience"] or {}).get("name"),
                     names(fields["key_skills"], "name"), names(fields["specializations"], "id"),
                     names(fields["professional_roles"], "id"), names(fields["languages"], "name"),
                     fields["description"])
    got = {r["id"]: tuple(r)[1:] for r in crawl.posting_backfill(spark, root).collect()}
    assert got == want


def test_backfill_shuffles_stubs_only(spark, root):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = crawl.backfilled_master(spark, root)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(setting, before)
    top = next(i for i, line in enumerate(plan) if "Union" in line)
    second = plan[top].index("Union")
    split = next(i for i in range(top + 1, len(plan)) if plan[i][second:].startswith("+- "))
    complete, stubs = "\n".join(plan[top + 1:split]), "\n".join(plan[split:])
    assert "Scan parquet" in complete and "Exchange" not in complete and "Exchange" in stubs


def test_adaptive_buckets_by_recursive_halving(spark, root):
    rows = crawl.adaptive_date_buckets(spark, root).collect()
    from pyspark.sql import functions as F

    from marketlens.operators import postings as P

    emp = P.decode_nested(postings.master_postings(spark, root).select("id", "employer"), ["employer"]).select(
        "id", P.whole_number(F.col("employer.id")).alias("e")).collect()
    emp = {r["id"]: r["e"] for r in emp}
    prep = postings.prepared_postings(spark, root).select("id", "published_at", "experience_name").collect()
    end = max(r["published_at"].date() for r in prep)
    per = {}
    for r in prep:
        if emp.get(r["id"]) is not None:
            per.setdefault(emp[r["id"]], []).append((r["published_at"].date(), r["experience_name"]))
    cap = presets.POSTINGS_PER_QUERY_CAP
    want = []

    def split(e, items, lo, hi):
        inside = [x for x in items if lo <= x[0] <= hi]
        if not inside:
            return
        if len(inside) <= cap:
            want.append((e, lo, hi, None, len(inside)))
        elif lo == hi:
            for exp in {x[1] for x in inside}:
                want.append((e, lo, hi, exp, sum(1 for x in inside if x[1] == exp)))
        else:
            half = (hi - lo).days // 2
            split(e, inside, lo, lo + dt.timedelta(half))
            split(e, inside, lo + dt.timedelta(half + 1), hi)

    for e, items in per.items():
        first = min(x[0] for x in items)
        hi = end
        while hi >= first:
            lo = hi - dt.timedelta(63)
            split(e, items, lo, hi)
            hi = lo - dt.timedelta(1)
    assert sorted(repr(tuple(r)) for r in rows) == sorted(repr(w) for w in want)


def test_rating_arithmetic(spark, root):
    m = matching.catalogue_matching(spark, root).collect()
    per = {}
    for r in m:
        key = (r["name_type"], r["position"])
        per.setdefault(key, [r["name"], r["counts"], 0])
        if r["course_id"] is not None:
            per[key][2] += 1
    got = {(r["name_type"], r["position"]): r for r in matching.gap_rating(spark, root).collect()}
    assert set(got) == set(per)
    for (kind, pos), (name, counts, courses) in per.items():
        ts = sum(v[1] for k, v in per.items() if k[0] == kind)
        tc = sum(v[2] for k, v in per.items() if k[0] == kind)
        ss = counts / ts * 100 if ts else None
        sc = courses / tc * 100 if tc else None
        if ss is None or sc is None:
            rating = None
        elif sc == 0:
            rating = 0.0 if ss > 0 else None
        else:
            rating = ss / sc / pos * 10
        g = got[(kind, pos)]
        assert g["courses"] == courses and g["total_search"] == ts and g["total_courses"] == tc
        for val, col in ((ss, "share_search"), (sc, "share_courses"), (rating, "rating")):
            if val is None:
                assert g[col] is None
            else:
                assert abs(g[col] - val) <= 0.05 + 1e-9


@pytest.mark.parametrize("cap", [1, 3])
def test_bucket_halving_with_small_caps(spark, cap):
    # Made-up postings of two employers; the small caps force halving down to single days.
    rows = spark.createDataFrame(
        [(e, d, x) for e in (1, 2) for d, x in [
            (dt.date(2022, 7, 31), "a"), (dt.date(2022, 7, 31), None), (dt.date(2022, 7, 31), "a"),
            (dt.date(2022, 7, 30), "b"), (dt.date(2022, 7, 1), "a"), (dt.date(2022, 6, 2), None),
            (dt.date(2022, 5, 20), "b"), (dt.date(2022, 5, 20), "b")][: 8 - e]],
        "e int, d date, x string")
    got = crawl.date_buckets(rows, "e", "d", "x", dt.date(2022, 7, 31), 64, cap).collect()
    items = {}
    for r in rows.collect():
        items.setdefault(r["e"], []).append((r["d"], r["x"]))
    want = []

    def split(e, its, lo, hi):
        inside = [x for x in its if lo <= x[0] <= hi]
        if not inside:
            return
        if len(inside) <= cap:
            want.append((e, lo, hi, None, len(inside)))
        elif lo == hi:
            for exp in {x[1] for x in inside}:
                want.append((e, lo, hi, exp, sum(1 for x in inside if x[1] == exp)))
        else:
            half = (hi - lo).days // 2
            split(e, inside, lo, lo + dt.timedelta(half))
            split(e, inside, lo + dt.timedelta(half + 1), hi)

    for e, its in items.items():
        hi = dt.date(2022, 7, 31)
        while hi >= min(x[0] for x in its):
            split(e, its, hi - dt.timedelta(63), hi)
            hi = hi - dt.timedelta(64)
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(w) for w in want)


def test_price_bands_and_summary(spark, root):
    import math

    import numpy as np

    pairs = matching.matching_pairs(spark, root).collect()
    by_term = {}
    for r in pairs:
        by_term.setdefault((r["name_type"], r["position"]), []).append(r)
    for key, rows in by_term.items():
        prices = [float(r["price"]) for r in rows]
        for q, col in zip(presets.PRICE_BAND_QUANTILES, ("iqr_05", "iqr_10", "iqr_15", "iqr_20")):
            lo, hi = np.quantile(prices, [q, 1 - q])
            for r in rows:
                assert r[col] == int(lo <= r["price"] <= hi)
    m = matching.catalogue_matching(spark, root).collect()
    got = {(r["name_type"], r["position"]): r for r in matching.match_summary(spark, root).collect()}
    terms = {}
    for r in m:
        terms.setdefault((r["name_type"], r["position"]), []).append(r)

    def measure(vals, kind, col):
        if not vals:
            return None
        v = float(np.median(vals)) if kind == "median" else float(np.mean(vals))
        return float(np.round(v, 1)) if col == "duration" else math.floor((v + 50) / 100) * 100.0

    for key, rows in terms.items():
        g = got[key]
        assert g["course_ids"] == sorted({r["course_id"] for r in rows if r["course_id"] is not None})
        for col in ("duration", "price"):
            for top in (False, True):
                vals = [r[col] for r in rows if r[col] is not None and r[col] > 0 and (r["top_school"] or not top)]
                for kind in ("median", "mean"):
                    want = measure(vals, kind, col)
                    have = g[f"{'top' if top else 'all'}_{col}_{kind}"]
                    assert (have is None and want is None) or abs(have - want) < 1e-9


def test_title_skill_profile(spark, root):
    rows = postings.prepared_postings(spark, root).select("name_part1", "key_skills_name").collect()
    titles = {}
    skills = {}
    for r in rows:
        if r["name_part1"] is not None:
            titles[r["name_part1"]] = titles.get(r["name_part1"], 0) + 1
        for s in r["key_skills_name"] or []:
            if s is not None:
                skills[s] = skills.get(s, 0) + 1
    top_t = {t for t, _ in sorted(titles.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]}
    top_s = {s for s, _ in sorted(skills.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]}
    want = {}
    for t in top_t:
        occ = {}
        for r in rows:
            if r["name_part1"] == t:
                for s in r["key_skills_name"] or []:
                    if s in top_s:
                        occ[s] = occ.get(s, 0) + 1
        total = sum(occ.values())
        kept = {s: n for s, n in occ.items() if n * 100.0 / total > 1.5}
        total2 = sum(kept.values())
        for s, n in kept.items():
            want[(t, s)] = (n, n * 100.0 / total2)
    got = {(r["title"], r["skill"]): (r["occurrences"], r["share_pct"])
           for r in postings.title_skill_profile(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, share) in want.items():
        assert got[k][0] == n and abs(got[k][1] - share) < 1e-9


def test_one_row_per_matched_course(spark, root):
    pairs = matching.matching_pairs(spark, root).collect()
    best = {}
    for r in pairs:
        key = (r["name_type"], r["position"], r["course_id"])
        rank = (-r["all_ratio"], -r["partition_ratio"], -r["title_ratio"],
                (r["category"] is None, r["category"] or ""), (r["partition"] is None, r["partition"] or ""))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    want = {k: (v[1]["partition"], v[1]["all_ratio"]) for k, v in best.items()}
    terms = {(r["name_type"], r["position"]) for r in matching.demand(spark, root).collect()}
    matched = {(k[0], k[1]) for k in want}
    for t in terms - matched:
        want[(t[0], t[1], None)] = (None, None)
    got = {(r["name_type"], r["position"], r["course_id"]): (r["partition"], r["all_ratio"])
           for r in matching.catalogue_matching(spark, root).collect()}
    assert got == want
