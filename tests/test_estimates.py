"""IT series, forecasts, salary estimates and skill extracts on small tables with known results."""

import datetime as dt

from marketlens.operators.timeseries import forecast
from marketlens.plans.dynamics import it_series
from marketlens.plans.market import estimate_salaries
from marketlens.plans.postings import specialization_skills

TAXONOMY = "kind string, id string, name string, children array<struct<id string, name string>>"


def test_it_series(spark):
    taxonomy = spark.createDataFrame(
        [("specialization", "1", "IT", [("1.110", "x")]), ("specialization", "11", "Other", [("11.1", "y")]),
         ("professional_role", "11", "IT", [("96", "dev")]), ("professional_role", "1", "Other", [("4", "z")])], TAXONOMY)
    terms = [("specialization", t, None) for t in ("1", "1.110", "1.11", "11", "11.1")]
    terms += [("professional_role", t, None) for t in ("1", "4", "11", "96")] + [("text", "a", True), ("text", "b", False), ("text", "1", None)]
    daily = spark.createDataFrame(terms, "search string, term string, is_it boolean")
    got = sorted((r.search, r.term) for r in it_series(daily, taxonomy).collect())
    assert got == [("professional_role", "11"), ("professional_role", "96"), ("specialization", "1"), ("specialization", "1.110"), ("text", "a")]


def test_forecast_follows_weekday_and_trend(spark):
    first = dt.date(2022, 6, 6)
    days = [first + dt.timedelta(days=i) for i in range(56)]
    rows = [("vacancy", "text", 1, "steady", d, 100 + 10 * d.weekday()) for d in days]
    rows += [("vacancy", "text", 1, "growing", d, 7 * (i // 7)) for i, d in enumerate(days)]
    rows += [("vacancy", "text", 1, "unknown", d, None) for d in days] + [("vacancy", "text", 1, "new", days[-1], 5)]
    daily = spark.createDataFrame(rows, "kind string, search string, area_id bigint, term string, date date, counts bigint")
    got = {(r.term, r.date): r for r in forecast(daily, damping=1.0).collect()}
    assert len(got) == 4 * 28
    for i in range(42, 70):
        d = first + dt.timedelta(days=i)
        part = "test" if i < 56 else "future"
        assert got["steady", d].part == part and got["steady", d].forecast == 100 + 10 * d.weekday()
        assert got["growing", d].forecast == 7 * (i // 7)
        assert got["unknown", d].forecast is None and got["unknown", d].actual is None
        assert got["new", d].forecast == (None if part == "test" else 5.0)
        assert got["steady", d].actual == (100 + 10 * d.weekday() if part == "test" else None)


def test_salary_estimates_learn_from_similar_postings_only(spark):
    rows = [(i, "dev", "senior", "A", 300.0) for i in (1, 2, 3)] + [(i, "qa", None, "A", 100.0) for i in (4, 6, 7, 8)]
    rows += [(5, "dev", "senior", "B", 9999.0), (10, "qa", "junior", None, None), (11, None, None, None, None)]
    postings = spark.createDataFrame(rows, "id bigint, name_part1 string, experience_name string, area_name string, salary_min double")
    got = {r.id: r for r in estimate_salaries(postings, min_postings=2).collect()}
    assert len(got) == len(rows) and got[5].held_out and got[5].stated == 9999.0
    assert [got[i].estimate for i in (1, 5, 10, 11)] == [300.0, 300.0, 100.0, 100.0]
    assert all(r.estimate is None for r in estimate_salaries(postings.filter("id = 5 or id = 10")).collect())


def test_skills_of_chosen_specializations(spark):
    taxonomy = spark.createDataFrame([("specialization", "1", "IT", [("1.50", "Systems")])], TAXONOMY)
    postings = spark.createDataFrame(
        [(1, "dev", 1.0, 2.0, "none", ["1.50", "1.5", "9.9"], ["SQL", "SQL", "  ", "", None], True), (2, "qa", None, None, None, None, ["SQL"], False)],
        "id bigint, name_part1 string, salary_min double, salary_max double, experience_name string, "
        "specializations_id array<string>, key_skills_name array<string>, is_it boolean")
    got = [(r.specialization_id, r.specialization_name, r.category, r.skill) for r in specialization_skills(postings, taxonomy, ["1.50", "9.9"]).collect()]
    assert sorted(got, key=repr) == [("1.50", "Systems", "01-IT", "SQL")] * 2 + [("9.9", None, None, "SQL")] * 2
