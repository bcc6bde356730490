"""Jobs over small made-up tables with every expected row written out."""

import datetime as dt

import pytest
from marketlens.operators import timeseries as T
from marketlens.plans import catalogue, crawl, matching
from marketlens.schemas import TABLES
from marketlens.sources.tables import table_path

NOON = dt.datetime(2022, 5, 1, 12)
BIG = 10_000


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables from rows that name only the columns they need; returns their folder."""

    def write(**rows):
        for name, given in rows.items():
            schema = TABLES[name]
            full = [tuple(row.get(c) for c in schema.names) for row in given]
            spark.createDataFrame(full, schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def crawl_root(tables):
    """Employer 5 stands twice in area 1 and once abroad; employer 7 has no vacancies; one id is no number."""
    page = lambda path, *items, size=BIG: {"path": path, "file_size": size, "items": items}
    listed = lambda area, key, name, n: {"source": "list", "area_id": area, "employer_id": key, "employer_name": name, "open_vacancies": n}
    log = lambda name, item, count=None: {"log": name, "item": item, "count": count, "logged_at": NOON}
    posting = lambda shard, key, employer=None, name="Analyst", size=BIG, **more: {
        "shard": shard, "shard_bytes": size, "fetched_at": NOON, "id": key, "name": name, "employer": employer, **more}
    return tables(
        employer_pages=[
            page("employers_area1_page0.json", ("5", "Acme", 10), ("7", None, 0), ("x", "No id", 3)),
            page("employers_area1_page1.json", ("9", "Tiny file", 4), size=65),
        ],
        employer_lists=[listed(1, 5, "Acme", 2500), listed(1, 5, "Acme", 2500), listed(99, 5, "Acme", 1), listed(99, 8, "Abroad", 30)],
        areas=[{"id": "113", "name": "Country part", "areas": [("1", "City"), ("2", "Town")]}, {"id": "200", "name": "Island", "areas": []}],
        fetch_log=[
            log("employers_done", "8.0", 3), log("employers_done", "5", 2), log("employers_done", "5", 1), log("employers_failed", "11"),
            log("areas_done", "2"), log("areas_failed", "200"),
        ],
        postings_raw=[
            posting("employer_5_vacancies.csv", "1", "{'id': '5', 'name': 'Acme'}"), posting("employer_5_vacancies.csv", "1.0", "{'id': '5'}"),
            posting("employer_5_vacancies.csv", "2", None), posting("employer_8_vacancies.csv", "3", "{'id': '8'}"),
            posting("area_1_vacancies.csv", "4", "{'name': 'No id'}", name="", size=200, **dict.fromkeys(crawl.DETAIL, "[]")),
        ],
    )


def test_shards_are_audited_and_reconciled(spark, crawl_root):
    assert rows(crawl.shard_audit(spark, crawl_root)) == [
        ("area_1_vacancies.csv", 200, 1, True, True, False),
        ("employer_5_vacancies.csv", BIG, 3, False, False, True), ("employer_8_vacancies.csv", BIG, 1, False, False, True),
    ]
    # Employer 5 has postings 1 and 2, as logged; of employer 8 only one of three is stored.
    assert rows(crawl.shard_row_reconciliation(spark, crawl_root)) == [(8, 3, 1)]


def test_catalogue_pages_are_counted_linked_and_paged(spark, tables):
    # Paid courses stand in a container of two classes.
    container = '<div class="{}"><div class="tab-course-item"><div class="m-course-title">SQL</div></div></div>'
    cards = container.format("tab-course-items tab-course-items-sticky") + container.format("tab-course-items-sticky")
    link = '<a class="sub-menu-link" href="{}"> {} </a>'
    menu = link.format("https://c.test/courses/sql", "SQL") * 2 + link.format("https://c.test/blog", "Blog") + '<a href="https://c.test/courses/x">X</a>'
    pager = '<ul class="pagination"><li><a href="/list?page=2">2</a></li><li><a href="/list?page={}">last</a></li></ul>'
    page = lambda site, url, html, day=1: {"site": site, "url": url, "fetched_at": dt.datetime(2022, 5, day), "html": html}
    root = tables(web_pages=[
        page("catalogue", "full", "<p>old</p>"), page("catalogue", "full", menu + cards, day=2),
        page("catalogue", "none", '<div class="breadcrumbs"><a>Home</a></div>'), page("catalogue", "other", "<p></p>"),
        page("shop", "https://s.test/list?sort=1", pager.format(3)), page("shop", "https://s.test/short", pager.format(1)),
        page("shop", "https://s.test/single", "<h1></h1>"),
    ])
    assert rows(catalogue.course_card_counts(spark, root)) == [("full", 2, 1), ("none", 0, 0)]
    assert rows(catalogue.section_links(spark, root)) == [("SQL", "https://c.test/courses/sql")]
    assert rows(catalogue.product_pagination(spark, root)) == [
        ("https://s.test/list?sort=1", n, f"https://s.test/list?page={n}") for n in (2, 3)]


def test_counts_of_both_kinds_side_by_side(spark):
    day = dt.date(2022, 5, 1)
    daily = spark.createDataFrame(
        [("vacancy", day, "text", None, "sql", None, 4), ("resume", day, "text", None, "sql", None, 9),
         ("vacancy", day, "text", 1, "sql", None, 5), ("vacancy", dt.date(2022, 5, 2), "text", None, "sql", None, 7)],
        "kind string, date date, search string, area_id long, term string, label string, counts long")
    aligned = T.align_kinds(daily)
    # A missing area equals another missing one, but no given one.
    sides = {(r.date.day, r.area_id): (r.vacancy_counts, r.resume_counts) for r in aligned.collect()}
    assert sides == {(1, None): (4, 9), (1, 1): (5, None), (2, None): (7, None)}
    long = {(r.kind, r.date.day, r.area_id): (r.vacancy_counts, r.resume_counts) for r in T.long_counts(daily, aligned).collect()}
    assert long == {("vacancy", 1, None): (4, 9), ("resume", 1, None): (4, 9), ("vacancy", 1, 1): (5, None), ("vacancy", 2, None): (7, None)}
    # The mean of 4 and 7 is 5.5, rounded to the even 6.
    means = {r.area_id: (r.vacancy_mean, r.resume_mean) for r in T.mean_counts(daily).collect()}
    assert means == {None: (6, 9), 1: (5, None)}


def test_each_posting_counts_once_for_a_term(spark):
    taxonomy = spark.createDataFrame(
        [{"kind": "specialization", "id": "1", "name": "IT", "children": [("1.1", "Web"), ("1.2", "Data")]},
         {"kind": "professional_role", "id": "11", "name": "IT", "children": [("1.1", "Developer")]}], TABLES["taxonomy"])
    patterns = spark.createDataFrame(
        [("python OR (data analyst)", ["python", "data analyst"]), ("cook", ["cook"]), ("empty", [])], "pattern string, alternatives array<string>")
    prepared = spark.createDataFrame(
        [(1, "Python data analyst", ["1.1", "1.2", "1.1"], None), (2, "Data engineer", ["1.2", None], "1.1"), (3, None, None, "11"), (4, "Analyst of data", [], "7")],
        "id long, name string, specializations_id array<string>, professional_roles_id string")
    counts = {(r.search, r.term): r.counts for r in matching.term_counts(prepared, taxonomy, patterns).collect()}
    assert counts == {
        ("specialization", "1"): 2, ("specialization", "1.1"): 1, ("specialization", "1.2"): 2,
        ("professional_role", "11"): 2, ("professional_role", "1.1"): 1,
        ("text", "python OR (data analyst)"): 2, ("text", "cook"): 0, ("text", "empty"): 0,
    }
