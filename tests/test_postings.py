import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import postings as P

# Shard rows below are made up for the tests.
RAW = ("shard string, shard_bytes bigint, fetched_at timestamp_ntz, id string, name string, salary string, "
       "employment string, schedule string, experience string, key_skills string, specializations string, "
       "professional_roles string, languages string, description string, area string, employer string, "
       "address string, created_at string, published_at string, snippet string, url string, counters bigint")


def raw_row(shard, id_, name, skills=None, specs=None, fetched=dt.datetime(2022, 6, 1), size=500, **kw):
    row = dict(shard=shard, shard_bytes=size, fetched_at=fetched, id=id_, name=name, salary=None, employment=None,
               schedule=None, experience=None, key_skills=skills, specializations=specs, professional_roles=None,
               languages=None, description=None, area=None, employer=None, address=None,
               created_at="2022-05-02T10:00:00+0300", published_at=None, snippet=None, url=None, counters=None)
    row.update(kw)
    return tuple(row[c.split()[0]] for c in RAW.split(", "))


def test_consolidation_prefers_enriched_row(spark):
    rows = spark.createDataFrame([
        raw_row("b.csv", "1", "Dev", fetched=dt.datetime(2022, 7, 1)),
        raw_row("a.csv", "1.0", "Dev", skills="[{'name': 'SQL'}]"),
        raw_row("a.csv", " 2", "QA"),
        raw_row("a.csv", "2", "QA"),
        raw_row("tiny.csv", "3", "Tiny", size=200),
        raw_row("a.csv", "4.5", "Bad id"),
        raw_row("a.csv", "5", ""),
    ], RAW)
    valid = P.with_posting_id(P.valid_shards(rows))
    out = {r["id"]: r for r in P.consolidate_postings(valid).collect()}
    assert sorted(out) == [1, 2]
    assert out[1]["key_skills"] == "[{'name': 'SQL'}]" and out[1]["url"] == "" and out[1]["counters"] == 0
    stub = {r["id"]: r for r in P.consolidate_postings(valid, prefer="stub").collect()}
    assert stub[1]["key_skills"] is None


def test_title_split(spark):
    df = spark.createDataFrame([("Analyst (Remote)",), ("A (b) c",), ("Dev",), ("Программист 1C",),
                                ("Тестировщик (асессор)",), (None,)], "name string")
    out = [(r["name_part1"], r["name_part2"]) for r in P.split_title(df).collect()]
    assert out == [("analyst", "remote"), ("a", "b) c"), ("dev", None), ("программист 1с", None),
                   ("асессор-тестировщик", None), (None, None)]


def test_gross_salary(spark):
    df = spark.createDataFrame([
        ({"from": 100000, "to": 150, "currency": "RUR", "gross": False},),
        ({"from": 100000, "to": None, "currency": "RUR", "gross": True},),
        ({"from": 100, "to": None, "currency": None, "gross": None},),
        (None,),
    ], "salary struct<from:bigint,to:bigint,currency:string,gross:boolean>")
    out = [(r["salary_min"], r["salary_max"]) for r in P.gross_salary(df).collect()]
    assert out == [(113000.0, 169.0), (100000.0, None), (113.0, None), (None, None)]


def test_posting_times_fill_and_drop(spark):
    df = spark.createDataFrame([(None, "2022-05-02T10:00:00+0300"), ("bad", "2022-05-02T10:00:00+0300"),
                                ("2022-05-03T11:00:00+0500", "вчера")], "published_at string, created_at string")
    out = P.parse_posting_times(df).collect()
    assert [(r[0], r[1]) for r in out] == [(dt.datetime(2022, 5, 2, 10), dt.datetime(2022, 5, 2, 10))]


def test_name_projection(spark):
    df = spark.createDataFrame([("[{'name': 'git'}, {'name': 'SQL'}, {'name': 'git'}]", "[]", "{'id': '1', 'name': 'E'}")],
                               "key_skills string, specializations string, employer string")
    df = P.decode_nested(df, ["key_skills", "specializations", "employer"])
    df = df.withColumn("area", F.lit(None).cast("struct<id:string,name:string>"))
    df = df.withColumn("experience", F.lit(None).cast("struct<id:string,name:string>"))
    df = df.withColumn("languages", F.lit(None).cast("array<struct<id:string,name:string>>"))
    r = P.project_names(df).first()
    assert r["key_skills_name"] == ["sql", "git", "git"]
    assert r["specializations_name"] is None and r["employer_name"] == "E"


def test_it_classification_and_recoding(spark):
    members = spark.createDataFrame([("1",), ("1.110",), ("1.89",), ("9.94",), ("12.92",)], "member string")
    df = spark.createDataFrame([
        (1, ["1.110", "2.1", "3.1"]), (2, ["1.110", "2.1", "3.1", "4.1"]),
        (3, ["1.110", "1.89", "2", "3", "4", "5", "6", "7", "8"]), (4, None), (5, []),
        (6, ["9.94", "12.92", "1.110"]),
    ], "id int, specializations_id array<string>")
    out = P.recode_tags(P.classify_by_tags(df, members)).orderBy("id").collect()
    assert [r["is_it"] for r in out] == [True, False, True, False, True, True]
    assert out[5]["specializations_id"] == ["1.110", "1.89"]
    assert out[1]["specializations_id"] == ["1.110", "2.1", "3.1", "4.1"]


def test_blocked_roles_keep_nulls(spark):
    df = spark.createDataFrame([(1, 128), (2, None), (3, 7)], "id int, professional_roles_id bigint")
    out = P.exclude_values(df, "professional_roles_id", P.blocked_roles(spark))
    assert sorted(r["id"] for r in out.collect()) == [2, 3]


def test_incomplete_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "x", "y")], "id int, a string, b string")
    assert [r["id"] for r in P.incomplete_rows(df, "all", ["a", "b"]).collect()] == [1]
    assert sorted(r["id"] for r in P.incomplete_rows(df, "any", ["a", "b"]).collect()) == [1, 2]


def test_classification_with_a_large_member_set(spark):
    members = spark.createDataFrame([(str(i),) for i in range(10001)] + [("1.110",)], "member string")
    df = spark.createDataFrame([(1, ["1.110", "x", "y"]), (2, ["x", "y", "z", "w"]), (3, None), (4, [])],
                               "id int, specializations_id array<string>")
    out = {r["id"]: r["is_it"] for r in P.classify_by_tags(df, members).collect()}
    assert out == {1: True, 2: False, 3: False, 4: True}
