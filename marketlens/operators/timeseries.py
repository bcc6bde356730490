"""Daily count series: load snapshots, find and fill gaps, align kinds, decompose and test.

A series is identified by ``SERIES`` columns.  Everything runs over all series
at once.  Window operators are partitioned by series, so a series' days stay
in one task; a series holds one row per day, so its size is bounded by the
calendar span, not by the data volume.  Gap filling, whose estimates feed
later days, is a fold over each series' missing days; only the regressions of
the stationarity test run as per-series pandas functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import is_truthy_flag
from marketlens.session import ship_package

SERIES = ["kind", "search", "area_id", "term"]


def load_snapshots(rows: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """One count per series and calendar day: the latest snapshot of the day wins.

    Ties go to the greater count, then the greater file name, so re-exported
    rows and file order never change the result.  Text series get ``is_it``
    parsed from their label; other series get NULL.
    """
    if terms is not None:
        rows = rows.filter(F.col("term").isin(list(terms)))
    rows = rows.withColumn("date", F.to_date("taken_at"))
    w = Window.partitionBy(*SERIES, "date").orderBy(
        F.col("taken_at").desc(), F.col("counts").desc_nulls_last(), F.col("file_name").desc()
    )
    kept = rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    is_it = F.when(F.col("search") == "text", is_truthy_flag("label"))
    return kept.select(*SERIES, "date", "label", is_it.alias("is_it"), "counts")


def table_missing_days(daily: DataFrame) -> Column:
    """Array of the days between the table's first and last date on which no series has a row.

    Returned as a scalar subquery: the array is bounded by the calendar span.
    """
    stats = daily.agg(F.min("date").alias("d0"), F.max("date").alias("d1"), F.collect_set("date").alias("p"))
    return stats.select(F.array_sort(F.array_except(F.sequence("d0", "d1"), "p"))).scalar()


def series_days(rows: DataFrame) -> DataFrame:
    """The (series, date) pairs that snapshot rows cover, without choosing a snapshot per day.

    Enough to find missing days: the daily table covers exactly these pairs.
    """
    return rows.select(*SERIES, F.to_date("taken_at").alias("date")).distinct()


def missing_dates(daily: DataFrame, scope: str = "table") -> DataFrame:
    """Series and days to fill.

    ``scope='table'``: days on which no series has a row, for every series.
    ``scope='series'``: each series' own missing days between its first and last date.
    """
    if scope == "table":
        series = daily.select(*SERIES).distinct()
        return series.select(*SERIES, F.explode(table_missing_days(daily)).alias("date"))
    own = daily.groupBy(*SERIES).agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    days = own.select(*SERIES, F.explode(F.sequence("d0", "d1")).alias("date"))
    return days.join(daily.select(*SERIES, "date"), [*SERIES, "date"], "left_anti")


def with_missing_rows(daily: DataFrame, missing: DataFrame) -> DataFrame:
    """Observed rows plus one NULL-count row per missing day, marked ``observed``."""
    obs = daily.select(*SERIES, "date", "counts", F.lit(True).alias("observed"))
    gaps = missing.select(*SERIES, "date", F.lit(None).cast("bigint").alias("counts"), F.lit(False).alias("observed"))
    return obs.unionByName(gaps)


def interpolate_linear(rows: DataFrame) -> DataFrame:
    """Fill NULL counts linearly by row position (not by date); ends take the nearest value."""
    order = Window.partitionBy(*SERIES).orderBy("date")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    r = rows.withColumn("_rn", F.row_number().over(order))
    known_rn = F.when(F.col("counts").isNotNull(), F.col("_rn"))
    r = (
        r.withColumn("_pv", F.last("counts", ignorenulls=True).over(before))
        .withColumn("_pr", F.last(known_rn, ignorenulls=True).over(before))
        .withColumn("_nv", F.first("counts", ignorenulls=True).over(after))
        .withColumn("_nr", F.first(known_rn, ignorenulls=True).over(after))
    )
    between = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_rn") - F.col("_pr")) / (
        F.col("_nr") - F.col("_pr")
    )
    value = F.coalesce(
        F.col("counts").cast("double"),
        F.when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), between),
        F.col("_pv").cast("double"),
        F.col("_nv").cast("double"),
    )
    return r.select(*SERIES, "date", value.alias("counts"))


# ----------------------------------------------------------------- gap filling


_EPOCH = "1970-01-01"
_POINT = "array<struct<_d:int,_v:double>>"


def _fill_step(acc, gap):
    """One day of the recurrence: estimate ``gap`` from observations and earlier fills, then remember it."""
    pts = F.coalesce(gap["_pts"], F.array().cast(_POINT))
    g = gap["_g"]
    before = F.concat(F.filter(pts, lambda p: p["_d"] < g), acc)
    after = F.filter(pts, lambda p: p["_d"] > g)
    prev, nxt = F.array_max(before), F.array_min(after)
    linear = (
        F.when(prev.isNotNull() & nxt.isNotNull(), (prev["_v"] + nxt["_v"]) / 2)
        .when(prev.isNotNull(), prev["_v"])
        .otherwise(nxt["_v"])
    )
    # The nearest earlier points are among the last four fills and the observations.
    recent = F.slice(acc, F.greatest(F.size(acc) - 3, F.lit(1)), 4)
    scored = F.transform(F.concat(pts, recent),
                         lambda p: F.struct(F.abs(p["_d"] - g).alias("dist"), p["_d"].alias("d"), p["_v"].alias("v")))
    top = F.slice(F.array_sort(scored), 1, 4)
    num = F.aggregate(top, F.lit(0.0), lambda t, p: t + p["v"] / p["dist"])
    den = F.aggregate(top, F.lit(0.0), lambda t, p: t + 1.0 / p["dist"])
    nearest = F.when(F.size(top) > 0, num / den)
    value = F.bround(F.round((linear + nearest) / 2, 9), 0)
    return F.when(value.isNull(), acc).otherwise(
        F.concat(acc, F.array(F.struct(g.alias("_d"), value.alias("_v")))))


def fill_gaps(rows: DataFrame) -> DataFrame:
    """Fill the NULL rows of :func:`with_missing_rows` by the mean of a linear and a nearest-days estimate.

    Days are filled in date order and each fill is known to later days.  All
    days of a series (bounded by the calendar) meet in one row, where its
    missing days are folded in order with ``aggregate``; each carries its four
    nearest observations on either side.  Observed rows come back unchanged
    (``filled`` false), NULL counts included.
    """
    day = F.datediff("date", F.lit(_EPOCH).cast("date"))
    point = F.struct(day.alias("_d"), F.col("counts").cast("double").alias("_v"))
    known = F.sort_array(F.collect_list(F.when(F.col("observed") & F.col("counts").isNotNull(), point)))
    per_series = rows.groupBy(*SERIES).agg(known.alias("_known"), F.sort_array(F.collect_list(F.when(~F.col("observed"), day))).alias("_days"))

    def with_nearest(g: Column) -> Column:
        earlier = F.size(F.filter("_known", lambda p: p["_d"] < g))
        return F.struct(g.alias("_g"), F.slice("_known", F.greatest(earlier - 3, F.lit(1)), F.least(earlier, F.lit(4)) + 4).alias("_pts"))

    fills = F.map_from_entries(F.aggregate(F.transform("_days", with_nearest), F.array().cast(_POINT), _fill_step))
    filled = per_series.where("size(_days) > 0").select(*SERIES, "_days", fills.alias("_fills")).select(*SERIES, F.explode("_days").alias("_d"), "_fills")
    observed = rows.filter("observed").select(*SERIES, "date", "counts", F.lit(False).alias("filled"))
    return observed.unionByName(filled.select(
        *SERIES, F.date_add(F.lit(_EPOCH).cast("date"), F.col("_d")).alias("date"),
        F.try_element_at("_fills", "_d").cast("bigint").alias("counts"), F.lit(True).alias("filled")))


def impute_nearest(rows: DataFrame, k: int = 4) -> DataFrame:
    """Inverse-distance estimate from the ``k`` nearest observed days, per missing day.

    Known days are numbered in date order per series.  The ``k`` nearest to a
    missing day are among the ``k`` known days before it and the ``k`` after
    it, so each missing row proposes those ``2k`` numbers and an equality
    join fetches them: the work is linear in the rows, never all pairs of a
    series.  Ties in distance go to the earlier day.
    """
    known = F.col("observed") & F.col("counts").isNotNull()
    upto = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = rows.withColumn("_k", F.sum(known.cast("int")).over(upto))
    points = r.filter(known).select(*SERIES, F.col("_k").alias("_idx"), F.col("date").alias("_d"),
                                    F.col("counts").cast("double").alias("_v"))
    gaps = r.filter(~F.col("observed")).select(*SERIES, "date", "_k")
    cands = gaps.select(*SERIES, "date", F.explode(F.sequence(F.col("_k") - (k - 1), F.col("_k") + k)).alias("_idx"))
    near = cands.join(points, [*SERIES, "_idx"]).withColumn("_dist", F.abs(F.datediff("date", "_d")).cast("double"))
    w = Window.partitionBy(*SERIES, "date").orderBy("_dist", "_d")
    near = near.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    est = near.groupBy(*SERIES, "date").agg(
        (F.sum(F.col("_v") / F.col("_dist")) / F.sum(1.0 / F.col("_dist"))).alias("counts"))
    return gaps.select(*SERIES, "date").join(est, [*SERIES, "date"], "left")


# ----------------------------------------------------------------- alignment


def align_kinds(filled: DataFrame, keys=("date", "search", "area_id", "term", "label")) -> DataFrame:
    """Vacancy and resume counts side by side: full outer join with NULL-safe key equality."""
    keys = list(keys)
    v = filled.filter(F.col("kind") == "vacancy").select(*[F.col(k).alias(f"v_{k}") for k in keys],
                                                         F.col("counts").alias("vacancy_counts"))
    r = filled.filter(F.col("kind") == "resume").select(*[F.col(k).alias(f"r_{k}") for k in keys],
                                                        F.col("counts").alias("resume_counts"))
    cond = None
    for k in keys:
        c = F.col(f"v_{k}").eqNullSafe(F.col(f"r_{k}"))
        cond = c if cond is None else cond & c
    j = v.join(r, cond, "full")
    return j.select(*[F.coalesce(F.col(f"v_{k}"), F.col(f"r_{k}")).alias(k) for k in keys],
                    "vacancy_counts", "resume_counts")


def long_counts(filled: DataFrame, aligned: DataFrame, keys=("date", "search", "area_id", "term", "label")) -> DataFrame:
    """Every daily row with its kind and both measures of its key."""
    keys = list(keys)
    a = aligned.select(*[F.col(k).alias(f"a_{k}") for k in keys], "vacancy_counts", "resume_counts")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"a_{k}"))
        cond = c if cond is None else cond & c
    return filled.join(a, cond, "left").select("kind", *keys, "vacancy_counts", "resume_counts")


def mean_counts(filled: DataFrame, keys=("search", "area_id", "term", "label")) -> DataFrame:
    """Mean daily count per series key and kind, rounded half to even; a missing side stays NULL."""
    keys = list(keys)
    m = filled.groupBy(*keys).agg(
        F.bround(F.avg(F.when(F.col("kind") == "vacancy", F.col("counts"))), 0).cast("bigint").alias("vacancy_mean"),
        F.bround(F.avg(F.when(F.col("kind") == "resume", F.col("counts"))), 0).cast("bigint").alias("resume_mean"),
    )
    return m


# ----------------------------------------------------------------- decomposition and tests


def decompose(daily: DataFrame, period: int = 7, min_rows: int = 14) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-phase season, residual.

    An even period has no middle row: its average takes one row more, and the
    rows at both ends count half.  Series with a NULL count or fewer than
    ``min_rows`` rows (at least two periods) are skipped.
    """
    half = period // 2
    width = 2 * half + 1
    by = Window.partitionBy(*SERIES)
    order = by.orderBy("date")
    frame = order.rowsBetween(-half, half)
    d = (
        daily.withColumn("_n", F.count(F.lit(1)).over(by))
        .withColumn("_nulls", F.count_if(F.col("counts").isNull()).over(by))
        .filter((F.col("_n") >= max(min_rows, 2 * period)) & (F.col("_nulls") == 0))
        .withColumn("_i", F.row_number().over(order) - 1)
        .withColumn("_w", F.count(F.lit(1)).over(frame))
        .withColumn("_ends", (F.first("counts").over(frame) + F.last("counts").over(frame)) / 2 if period % 2 == 0 else F.lit(0))
        .withColumn("trend", F.when(F.col("_w") == width, (F.sum("counts").over(frame) - F.col("_ends")) / F.lit(float(period))))
        .withColumn("_phase", F.col("_i") % period)
    )
    phase = Window.partitionBy(*SERIES, "_phase")
    d = d.withColumn("_m", F.avg(F.col("counts") - F.col("trend")).over(phase))
    # Mean of the per-phase means: each phase counted once.
    d = d.withColumn("_first", F.row_number().over(phase.orderBy("date")) == 1)
    d = d.withColumn("_mm", F.sum(F.when(F.col("_first"), F.col("_m"))).over(by) / F.lit(float(period)))
    d = d.withColumn("seasonal", F.col("_m") - F.col("_mm"))
    resid = F.when(F.col("trend").isNotNull(), F.col("counts") - F.col("trend") - F.col("seasonal"))
    return d.select(*SERIES, "date", "counts", "trend", "seasonal", resid.alias("resid"))


def forecast(daily: DataFrame, days: int = 14, damping: float = 0.5) -> DataFrame:
    """Expected counts of every series for the ``days`` after the table's last date, and for the last ``days`` known ones.

    A day's forecast is the series' latest known count on the same weekday (its
    latest count of all if there is none), moved by the series' mean weekly
    change over four weeks, times ``damping``, for each week between; never below 0.
    Rows of ``part`` ``test`` use only counts from before the tested days.
    """
    last = daily.agg(F.max("date").alias("d")).select("d").scalar()
    known = daily.filter("counts is not null")
    point = F.struct("date", F.col("counts").cast("double").alias("v"))
    weekly = Window.partitionBy(*SERIES, F.weekday("date")).orderBy("date")
    before = known.withColumn("_change", (F.col("counts") - F.lag("counts").over(weekly)) * 7 / F.datediff("date", F.lag("date").over(weekly)))
    series, parts = daily.select(*SERIES).distinct(), []
    for part, end in (("test", F.date_sub(last, days)), ("future", last)):
        used = before.filter(F.col("date") <= end)
        on_weekday = [F.max(F.when(F.weekday("date") == w, point)) for w in range(7)]
        learnt = used.groupBy(*SERIES).agg(
            F.array(*on_weekday).alias("_same"), F.max(point).alias("_latest"),
            F.avg(F.when(F.col("date") > F.date_sub(end, 28), F.col("_change"))).alias("_slope"))
        ahead = series.join(learnt, SERIES, "left").withColumn("date", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))))
        base = F.coalesce(F.get("_same", F.weekday("date")), "_latest")
        moved = base["v"] + damping * F.coalesce("_slope", F.lit(0.0)) * F.datediff("date", base["date"]) / 7
        parts.append(ahead.select(*SERIES, "date", F.lit(part).alias("part"), F.when(base.isNotNull(), F.greatest(moved, F.lit(0.0))).alias("forecast")))
    actual = daily.select(*SERIES, "date", F.col("counts").alias("actual"))
    return parts[0].unionByName(parts[1]).join(actual, [*SERIES, "date"], "left").select(*SERIES, "date", "part", "actual", "forecast")


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(t: float) -> float:
    """MacKinnon (1994) approximate p-value of the ADF t-statistic, constant-only model."""
    if t <= -1.61:
        if t < -18.83:
            return 0.0
        return _phi(2.1659 + 1.4412 * t + 0.038269 * t * t)
    if t > 2.74:
        return 1.0
    return _phi(1.7339 + 0.93202 * t - 0.12745 * t * t - 0.010368 * t ** 3)


def _adf_design(y: np.ndarray, p: int, nobs: int | None = None):
    dy = np.diff(y)
    usable = len(dy) - p
    if nobs is not None:
        usable = nobs
    rows = range(len(dy) - usable, len(dy))
    x = np.column_stack(
        [np.ones(usable), y[[t for t in rows]]] + [dy[[t - j for t in rows]] for j in range(1, p + 1)]
    )
    return x, dy[list(rows)]


def _ols(x: np.ndarray, z: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf_test(values: np.ndarray, alpha: float = 0.05) -> dict:
    """Augmented Dickey-Fuller test with a constant; lag chosen by AIC on a common sample."""
    y = np.asarray(values, dtype=float)
    n_rows = len(y)
    if n_rows < 10:
        return {"status": "short"}
    if np.all(y == y[0]):
        return {"status": "constant"}
    max_lag = min(int(math.ceil(12.0 * (n_rows / 100.0) ** 0.25)), n_rows // 2 - 2)
    max_lag = max(max_lag, 0)
    common = len(y) - 1 - max_lag
    best, best_aic = 0, None
    for p in range(0, max_lag + 1):
        x, z = _adf_design(y, p, nobs=common)
        _, ssr = _ols(x, z)
        if ssr <= 0:
            continue
        aic = common * math.log(ssr / common) + 2 * x.shape[1]
        if best_aic is None or aic < best_aic:
            best, best_aic = p, aic
    x, z = _adf_design(y, best)
    beta, ssr = _ols(x, z)
    n, k = x.shape
    if ssr <= 0 or n <= k:
        return {"status": "constant"}
    sigma2 = ssr / (n - k)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    t = float(beta[1] / math.sqrt(cov[1, 1]))
    pv = adf_p_value(t)
    return {"status": "ok", "lag": best, "n": n, "statistic": t, "p_value": pv, "stationary": pv < alpha}


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    res = adf_test(pdf["counts"].dropna().to_numpy(dtype=float))
    key = pdf.iloc[0]
    return pd.DataFrame(
        [{
            "kind": key["kind"], "search": key["search"], "area_id": key["area_id"], "term": key["term"],
            "status": res["status"], "lag": res.get("lag"), "n": res.get("n"), "statistic": res.get("statistic"),
            "p_value": res.get("p_value"), "stationary": res.get("stationary"),
        }]
    ).astype({"lag": "Int32", "n": "Int64", "statistic": "Float64", "p_value": "Float64", "stationary": "boolean"})


def stationarity(daily: DataFrame) -> DataFrame:
    """ADF test of every series over its non-NULL counts, one row per series; one without counts is ``short``."""
    rows = daily.select(*SERIES, "date", "counts")
    ship_package(daily.sparkSession)
    return rows.groupBy(*SERIES).applyInPandas(
        _adf_group,
        "kind string, search string, area_id bigint, term string, status string, lag int, n bigint, "
        "statistic double, p_value double, stationary boolean",
    )
