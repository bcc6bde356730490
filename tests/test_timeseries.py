import datetime as dt

import numpy as np

from marketlens.operators import timeseries as T

SERIES = "kind string, search string, area_id bigint, term string, date date, counts bigint, observed boolean"


def series_rows(spark, days_values, missing, term="t"):
    base = dt.date(2022, 6, 1)
    rows = [("vacancy", "text", 1, term, base + dt.timedelta(d - 1), v, True) for d, v in days_values]
    rows += [("vacancy", "text", 1, term, base + dt.timedelta(d - 1), None, False) for d in missing]
    return spark.createDataFrame(rows, SERIES)


def filled(spark, days_values, missing):
    out = T.fill_gaps(series_rows(spark, days_values, missing)).orderBy("date").collect()
    return {(r["date"] - dt.date(2022, 6, 1)).days + 1: r["counts"] for r in out}


def test_gap_fill_worked_examples(spark):
    assert filled(spark, [(1, 10), (2, 20), (4, 40), (5, 86)], [3])[3] == 33
    out = filled(spark, [(1, 10), (2, 20), (5, 80), (6, 90)], [3, 4])
    assert out[3] == 45 and out[4] == 61


def test_gap_fill_keeps_observed_rows(spark):
    rows = series_rows(spark, [(1, 10), (2, None), (4, 30)], [3])
    out = {r["date"].day: (r["counts"], r["filled"]) for r in T.fill_gaps(rows).collect()}
    assert out[2] == (None, False) and out[1] == (10, False) and out[3][1] is True


def test_nearest_and_linear_use_observed_values_only(spark):
    rows = series_rows(spark, [(1, 10), (2, 20), (5, 80), (6, 90)], [3, 4])
    near = {r["date"].day: r["counts"] for r in T.impute_nearest(rows).collect()}
    # Day 3: neighbours 2, 1, 5, 6 at distances 1, 2, 2, 3.
    assert abs(near[3] - (20 / 1 + 10 / 2 + 80 / 2 + 90 / 3) / (1 + 1 / 2 + 1 / 2 + 1 / 3)) < 1e-9
    lin = {r["date"].day: r["counts"] for r in T.interpolate_linear(rows.drop("observed")).collect()}
    assert lin[3] == 40.0 and lin[4] == 60.0 and lin[1] == 10.0


def test_missing_dates_scopes(spark):
    rows = spark.createDataFrame([
        ("v", "s", 1, "a", dt.date(2022, 1, 1), 1), ("v", "s", 1, "a", dt.date(2022, 1, 4), 1),
        ("v", "s", 1, "b", dt.date(2022, 1, 2), 1),
    ], "kind string, search string, area_id bigint, term string, date date, counts bigint")
    table = sorted((r["term"], r["date"].day) for r in T.missing_dates(rows, "table").collect())
    assert table == [("a", 3), ("b", 3)]
    own = sorted((r["term"], r["date"].day) for r in T.missing_dates(rows, "series").collect())
    assert own == [("a", 2), ("a", 3)]


def test_decomposition_recovers_trend_and_season(spark):
    season = [3.0, -1.0, 2.0, -4.0, 0.0, 1.0, -1.0]
    base = dt.date(2022, 6, 1)
    rows = [("v", "s", 1, "a", base + dt.timedelta(t), int(100 + 7 * t + season[t % 7] * 7)) for t in range(21)]
    df = spark.createDataFrame(rows, "kind string, search string, area_id bigint, term string, date date, counts bigint")
    out = T.decompose(df).orderBy("date").collect()
    assert out[0]["trend"] is None and out[3]["trend"] == 100 + 7 * 3
    for t, r in enumerate(out):
        assert abs(r["seasonal"] - season[t % 7] * 7) < 1e-9
        if r["resid"] is not None:
            assert abs(r["resid"]) < 1e-9


def test_adf_p_values_at_critical_values():
    assert abs(T.adf_p_value(-3.43) - 0.01) < 0.002
    assert abs(T.adf_p_value(-2.86) - 0.05) < 0.003
    assert abs(T.adf_p_value(-2.57) - 0.10) < 0.005
    assert T.adf_p_value(-20) == 0.0 and T.adf_p_value(3) == 1.0


def test_adf_lag_zero_matches_least_squares():
    rng = np.random.default_rng(0)
    y = np.cumsum(rng.normal(size=12))
    res = T.adf_test(y)
    assert res["status"] == "ok"
    # The chosen lag is refitted on all usable rows; check the statistic by hand.
    p = res["lag"]
    dy = np.diff(y)
    rows = range(p, len(dy))
    x = np.column_stack([np.ones(len(rows)), y[list(rows)]] + [dy[[t - j for t in rows]] for j in range(1, p + 1)])
    z = dy[list(rows)]
    beta, *_ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    s2 = resid @ resid / (len(z) - x.shape[1])
    t = beta[1] / np.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
    assert abs(res["statistic"] - t) < 1e-9


def test_adf_status_for_short_and_constant_series():
    assert T.adf_test(np.arange(5.0))["status"] == "short"
    assert T.adf_test(np.full(30, 4.0))["status"] == "constant"


def _fill_by_hand(known, gaps):
    """The gap rule written directly: fills in date order, each fill known afterwards."""
    known = dict(known)
    out = {}
    for g in sorted(gaps):
        if not known:
            out[g] = None
            continue
        days = sorted(known)
        before = [d for d in days if d < g]
        after = [d for d in days if d > g]
        if before and after:
            lin = (known[before[-1]] + known[after[0]]) / 2
        else:
            lin = known[before[-1]] if before else known[after[0]]
        near = sorted(days, key=lambda d: (abs(d - g), d))[:4]
        knn = sum(known[d] / abs(d - g) for d in near) / sum(1 / abs(d - g) for d in near)
        value = int(round(round((lin + knn) / 2, 9)))
        out[g] = value
        known[g] = float(value)
    return out


def test_gap_fill_matches_the_rule_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None)
    @given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 500)), min_size=1, max_size=15, unique_by=lambda x: x[0]),
           st.sets(st.integers(1, 45), min_size=1, max_size=10))
    def check(observed, gaps):
        gaps = sorted(gaps - {d for d, _ in observed})
        if not gaps:
            return
        rows = series_rows(spark, observed, gaps)
        got = {(r["date"] - dt.date(2022, 6, 1)).days + 1: r["counts"]
               for r in T.fill_gaps(rows).filter("filled").collect()}
        assert got == _fill_by_hand({d: float(v) for d, v in observed}, gaps)

    check()


def test_even_periods_average_thirteen_months_with_half_ends(spark):
    season = [5, 3, 0, -2, -6, -1, 4, 7, 2, -3, -5, -4]  # sums to zero
    rows = series_rows(spark, [(i + 1, 100 + 2 * i + season[i % 12]) for i in range(36)], [])
    out = T.decompose(rows, period=12).orderBy("date").collect()
    assert [r["trend"] is None for r in out] == [True] * 6 + [False] * 24 + [True] * 6
    for i, r in enumerate(out):
        assert abs(r["seasonal"] - season[i % 12]) < 1e-9
        assert r["trend"] is None or abs(r["trend"] - (100 + 2 * i)) < 1e-9 and abs(r["resid"]) < 1e-9


def test_series_without_counts_are_short(spark):
    rows = series_rows(spark, [(i, None) for i in range(1, 20)], []).unionByName(series_rows(spark, [(i, 5) for i in range(1, 20)], [], "u"))
    assert {r["term"]: (r["status"], r["n"]) for r in T.stationarity(rows).collect()} == {"t": ("short", None), "u": ("constant", None)}


def test_gaps_are_filled_with_one_shuffle(spark):
    plan = T.fill_gaps(series_rows(spark, [(1, 10), (2, 20), (4, 40)], [3]))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 0 and plan.count("Aggregate") <= 2
