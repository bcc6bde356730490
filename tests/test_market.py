"""Market reports over small tables with known numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import extract as X
from marketlens.operators import matching as M
from marketlens.plans import catalogue, crawl, market

AREAS = [("1", "North", [("11", "Port"), ("12", "Hill")]), ("2", "South", [("11", "Port")]), ("3", "Island", [])]


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(AREAS, "id string, name string, areas array<struct<id string, name string>>")


def test_cities_count_in_their_region(spark, areas):
    rows = [("11", 1, 100.0, "cook"), ("12", 1, 300.0, "baker"), ("1", 2, None, "baker"), ("3", None, 50.0, None), ("99", 4, None, "cook"), (None, 5, 10.0, "cook")]
    postings = spark.createDataFrame(rows, "area_id string, employer_id long, salary_min double, name_part1 string")
    got = {r["region_id"]: tuple(r)[1:] for r in market.regional_market(postings, areas).collect()}
    assert got["1"] == ("North", 3, 2, 150.0, 200.0, 250.0, "baker", pytest.approx(200 / 3))
    assert got["3"] == ("Island", 1, 0, 50.0, 50.0, 50.0, None, None)
    assert got[None] == (None, 2, 2, 10.0, 10.0, 10.0, "cook", 100.0)
    assert len(got) == 3


def test_lift_of_skills_listed_together(spark):
    lists = [(["b", "a", "a"],), (["a", "b", "c"],), (["c", None],), ([],), (None,)]
    got = market.associations(spark.createDataFrame(lists, "s array<string>"), "s").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == {
        ("a", "b"): (2, 2, 2, 1.5), ("a", "c"): (1, 2, 2, 0.75), ("b", "c"): (1, 2, 2, 0.75)}


def test_distribution_of_salary_bounds(spark):
    rows = [(float(v), None) for v in range(0, 101)]
    lower, upper = sorted(market.bounds_distribution(spark.createDataFrame(rows, "salary_min double, salary_max double")).collect(), key=lambda r: r["bound"] == "salary_max")
    assert lower["n"] == 101 and (lower["lowest"], lower["median"], lower["highest"]) == (0, 50, 100)
    assert lower["histogram"] == [1] * 99 + [2]
    assert upper["n"] == 0 and upper["outliers"] == 0 and upper["histogram"] is None and upper["q1"] is None


def test_coverage_of_titles_by_schools(spark):
    profile = spark.createDataFrame([("cook", "knives", 60.0), ("cook", "soups", 40.0)], "title string, skill string, share_pct double")
    matches = spark.createDataFrame(
        [("key_skill", "Knives", 1, "A"), ("key_skill", "Soups", 1, "A"), ("key_skill", "Soups", 2, "B"), ("vacancy", "Knives", 3, "B"), ("key_skill", "Knives", None, None)],
        "name_type string, name string, course_id long, school string")
    got = {tuple(r) for r in market.title_coverage(profile, matches).collect()}
    assert got == {("cook", "A", 2, 1, 100.0), ("cook", "B", 1, 1, 40.0)}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_reports_add_up_over_whole_tables(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    n = market.prepared_postings(spark, root).count()
    assert market.regional_market_report(spark, root).agg(F.sum("postings")).first()[0] == n
    assert market.postings_per_day(spark, root).agg(F.sum("postings")).first()[0] == n
    paid = market.prepared_postings(spark, root).agg(F.count("salary_min"), F.count("salary_max")).first()
    by_bound = dict(market.salary_by_currency(spark, root).groupBy("bound").agg(F.sum("count")).collect())
    assert (by_bound["salary_min"], by_bound["salary_max"]) == tuple(paid)
    top = market.top_employers_and_places(spark, root).collect()
    assert {r["field"] for r in top} == {"employer", "area", "region"} and max(r["rank"] for r in top) <= 20
    coverage = [r["coverage"] for r in market.employer_posting_coverage(spark, root).collect()]
    assert coverage == sorted(coverage)


def test_asset_names_without_type_or_with_fragment(spark):
    rows = [("http://a/clip", None, None, 5), ("http://a/x.png?v=1#top", None, "image/png", 5), ("http://b/x.png", None, None, None)]
    assets = spark.createDataFrame(rows, "url string, content_disposition string, content_type string, content_length long")
    got = dict(catalogue.build_manifest(assets).collect())
    assert got["http://a/clip"] == "clip"
    assert got["http://a/x.png?v=1#top"] == "x.png"
    assert got["http://b/x.png"].endswith("_x.png") and len(got["http://b/x.png"]) == 14


def test_links_with_spaces_quotes_and_prefixes_are_rewritten(spark):
    manifest = spark.createDataFrame(
        [("http://a.b/my file.png", "1.png"), ("http://a.b/it's", "2"), ("http://a.b", "3"), ("http://a.b/my", "4")], "url string, local_name string")
    html = "<img src='http://a.b/my file.png'> http://a.b/it's http://a.bc http://a.b/my http://z/"
    pages = spark.createDataFrame([("p", dt.datetime(2022, 1, 1), html), ("q", dt.datetime(2022, 1, 1), None)], "url string, fetched_at timestamp_ntz, html string")
    got = {r["url"]: r["html"] for r in catalogue.rewrite_links(pages, manifest).collect()}
    assert got == {"p": "<img src='files/1.png'> files/2 files/3c files/4 http://z/", "q": None}


def test_only_strict_json_objects_are_valid_responses(spark):
    bodies = {'{"id": 1}': "ok", "{'id': 1}": "invalid", '{"a":1} x': "invalid", '{"a":1},{"b":2}': "invalid", "[1]": "invalid", "": "invalid",
              '{"errors": [1]}': "blocked", '{"errors": [1], "description": "gone"}': "not_found", None: "invalid"}
    got = crawl.triage(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r["body"]: r["label"] for r in got.collect()} == bodies


def test_category_is_found_in_any_breadcrumbs(spark):
    html = '<div class="breadcrumbs"><a href="/">home</a></div><div class="breadcrumbs"><a href="/courses_category/x">Design</a></div>'
    pages = spark.createDataFrame([("u", dt.datetime(2022, 1, 1), html)], "url string, fetched_at timestamp_ntz, html string")
    assert X.page_cards(pages).first()["category"] == "Design"


def test_no_break_space_separates_words_of_a_title(spark):
    left = spark.createDataFrame([("web design",)], "a string")
    right = spark.createDataFrame([("web\u00a0design",), ("design",)], "b string")
    assert [r["b"] for r in M.similarity_join(left, right, "a", "b").collect()] == ["web\u00a0design"]
