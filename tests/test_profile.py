import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import profile as A


def test_null_outliers_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)], "id int, v double")
    out = A.null_outliers(df, ["v"]).orderBy("id").collect()
    assert [r["v"] for r in out] == [None, 2.0, 4.0, None, None]


def test_describe_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    r = A.describe_numeric(df, ["v"]).first()
    assert r["count"] == 8 and abs(r["mean"] - np.mean(vals)) < 1e-12
    assert abs(r["std"] - np.std(vals, ddof=1)) < 1e-12
    assert [r["q25"], r["q50"], r["q75"]] == list(np.quantile(vals, [0.25, 0.5, 0.75]))


def test_histogram_keeps_empty_bins_and_closes_last(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (None,)], "v double")
    out = A.histogram(df, "v", bins=5).collect()
    assert len(out) == 5 and [r["count"] for r in out] == [1, 0, 0, 0, 2]
    assert out[0]["lower"] == 0.0 and out[4]["upper"] == 10.0
    same = A.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", bins=4).collect()
    assert [r["count"] for r in same] == [2, 0, 0, 0] and all(r["lower"] == 3.0 for r in same)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = list(rng.normal(100, 10, 200)) + [400.0, -300.0]
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    r = A.box_stats(df, "v", "g").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert abs(r["q1"] - q1) < 1e-9 and r["lower_whisker"] == min(inside) and r["upper_whisker"] == max(inside)
    assert r["outliers"] == len(vals) - len(inside)


def test_group_shares_sum_to_100(spark):
    df = spark.createDataFrame([("t", "a"), ("t", "a"), ("t", "b"), ("u", "a")], "title string, exp string")
    out = A.group_shares(df, "title", "exp").groupBy("title").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 1e-9 for r in out)


def test_top_values_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "v string, n bigint")
    assert [r["v"] for r in A.top_values(df, "v", "n", 2).collect()] == ["c", "a"]


def test_columns_are_profiled(spark):
    df = spark.createDataFrame([(1, "a", None, [1]), (1, "b", None, [1]), (2, None, None, []), (2, "a", None, None)], "n int, `t.x` string, e double, l array<int>")
    got = {tuple(r) for r in A.profile_columns(df).collect()}
    assert got == {("n", "int", 4, 0, 2), ("t.x", "string", 3, 1, 2), ("e", "double", 0, 4, 0), ("l", "array<int>", 3, 1, 2)}
    assert {tuple(r)[2:] for r in A.profile_columns(df.limit(0)).collect()} == {(0, 0, 0)}


def test_quantiles_by_rank_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "many values": rng.normal(0, 1e6, 5_000), "few values": rng.integers(0, 4, 3_000).astype(float),
        "one": np.array([2.5]), "two": np.array([1.0, 4.0]), "hot value": np.array([5.0] * 2_000 + [1.0, 9.0, 9.5]),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("many values", None), ("empty", None), (None, 1.0)]
    qs = (0.0, 0.005, 0.25, 0.5, 0.9, 0.995, 1.0)
    got = {r.g: r.quantiles for r in A.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", "g", qs).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, qs), rtol=1e-12, atol=1e-9), g


def test_columns_and_groups_without_values(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", 2.0, 3)], "g string, v double, w int")
    boxes = {r.g: tuple(r)[1:] for r in A.box_stats(df, "v", "g").collect()}
    assert boxes == {"a": (0, None, None, None, None, None, 0), "b": (1, 2.0, 2.0, 2.0, 2.0, 2.0, 0)}
    empty = {r.column: tuple(r)[1:] for r in A.describe_numeric(df.limit(0), ["v", "w"]).collect()}
    assert empty == {"v": (0, *[None] * 7), "w": (0, *[None] * 7)}
    assert A.null_outliers(df.filter("v is null"), ["v", "w"]).collect() == [("a", None, 1)]


def test_dates_and_weekdays(spark):
    # 2024-01-01 is a Monday.
    times = ["2024-01-01 10:00:00", "2024-01-01 23:59:59", "2024-01-08 00:00:00", "2024-01-03 12:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [(r.column, str(r.first_date), str(r.last_date)) for r in A.date_span(df, ["t"]).collect()] == [("t", "2024-01-01", "2024-01-08")]
    week = {r.weekday: (r.days, r["mean"], r["std"]) for r in A.weekday_profile(df.dropna(), "t").collect()}
    assert week == {0: (2, 1.5, 0.5**0.5), 2: (1, 1.0, None)}
