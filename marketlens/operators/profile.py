"""Profiling and aggregation operators over the prepared postings.

Every statistic is an aggregate with a partial (map-side) phase; exact
quantiles are picked by rank from ranges of values, so no task holds all
distinct values of a column or group.  Thresholds computed over a whole column (quantile bounds, histogram range)
enter the row-level plan as scalar subqueries, not as joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency of each non-null value; a whole array can be a value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def tag_counts(df: DataFrame, col: str, value: str = "tag", out: str = "count") -> DataFrame:
    """Frequency of array elements over all rows; repeats within a list count each time."""
    return (
        df.select(F.explode(col).alias(value))
        .filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias(out))
    )


def top_values(counts: DataFrame, value: str, count: str, k: int, rank: str | None = None) -> DataFrame:
    """The ``k`` most frequent values: count descending, then value ascending (binary)."""
    top = counts.orderBy(F.col(count).desc(), F.col(value).asc()).limit(k)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(value).asc())))
    return top


def top_per_group(counts: DataFrame, group: str, value: str, count: str, k: int, rank: str = "position") -> DataFrame:
    """The ``k`` most frequent values of each group, numbered from 1.

    ``row_number() <= k`` becomes a WindowGroupLimit, applied before the
    shuffle as well, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(value).asc())
    return counts.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, non-null, null and distinct counts of every column, one row per column.

    Values travel as 128-bit hashes beside the number of their column, and equal
    ones are combined before the shuffle, so long texts and lists are never copied.
    """
    def hashed(i: int, c: str) -> Column:
        value = F.struct(F.lit(i).alias("i"), F.xxhash64(F.col(f"`{c}`")).alias("a"), F.xxhash64(F.lit(i), F.col(f"`{c}`")).alias("b"))
        return F.when(F.col(f"`{c}`").isNotNull(), value)

    row = F.struct(F.lit(-1).alias("i"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    values = df.select(F.explode(F.array_compact(F.array(row, *[hashed(i, c) for i, c in enumerate(df.columns)]))).alias("v"))
    per_value = values.groupBy("v.i", "v.a", "v.b").agg(F.count("*").alias("n"))
    counts = per_value.groupBy("i").agg(F.sum("n").alias("n"), F.count("*").alias("d"))
    found = counts.agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("n", "d")))).alias("m"))
    count = lambda i, field: F.coalesce(F.try_element_at("m", F.lit(i))[field], F.lit(0).cast("long"))
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            count(i, "n").alias("non_null"),
            (count(-1, "n") - count(i, "n")).alias("nulls"),
            count(i, "d").alias("distinct_values"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return found.select(F.inline(F.array(*entries)))


#: Ranges with about equally many distinct values, into which the values of a group are cut for ranking.
RANGES = 100


def exact_quantiles(df: DataFrame, value: str, by: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles of each group, interpolated between neighbouring ranks: (``by``, ``quantiles``).

    Equal values are counted together and cut into ranges.  The sizes of the
    ranges tell which of them hold the wanted ranks; only these are sorted,
    each on its own.  Rows without a value or a group are left out, and so are
    groups without any value.
    """
    values = df.select(F.col(by).alias("g"), F.col(value).cast("double").alias("x")).dropna()
    counts = values.groupBy("g", "x").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("g").agg(F.percentile_approx("x", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    ranged = counts.join(cuts, "g").select("g", "x", "n", F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("range"))

    group = Window.partitionBy("g")
    sizes = ranged.groupBy("g", "range").agg(F.sum("n").alias("size")).select(
        "g", "range", "size", F.sum("size").over(group).alias("total"),
        (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("before"))
    places = [(F.col("total") - 1) * F.lit(float(q)) for q in qs]
    ranks = F.array(*[edge(p) for p in places for edge in (F.floor, F.ceil)])
    wanted = sizes.filter(F.exists(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size"))))

    last = F.col("before") + F.sum("n").over(Window.partitionBy("g", "range").orderBy("x"))
    ranked = ranged.join(wanted, ["g", "range"]).withColumn("last", last)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("last")) & (rank >= F.col("last") - F.col("n")), F.col("x")))

    found = ranked.groupBy("g", "total").agg(F.array(*[F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high")) for p in places]).alias("v"))
    between = [
        F.when(v["low"] == v["high"], v["low"]).otherwise((F.ceil(p) - p) * v["low"] + (p - F.floor(p)) * v["high"])
        for p, v in zip(places, (F.col("v")[i] for i in range(len(places))))
    ]
    return found.select(F.col("g").alias(by), F.array(*between).alias("quantiles"))


def _column_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """(column, quantiles) of each column that has a value."""
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols]
    return exact_quantiles(df.select(F.inline(F.array(*cells))), "x", "column", qs)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column."""
    def summary(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"))

    rows = df.agg(F.array(*[summary(c) for c in cols]).alias("rows")).select(F.inline("rows"))
    return rows.join(_column_quantiles(df, cols, (0.25, 0.5, 0.75)), "column", "left").select(
        "column", "count", "mean", "std", "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Quantiles by ``percentile_approx``: rank error at most ``1/accuracy`` of n, bounded memory."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts.append(
            df.agg(F.percentile_approx(x, list(qs), accuracy).alias("_v")).select(
                F.inline(
                    F.arrays_zip(
                        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                        F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast("double"), len(qs))).alias("value"),
                    )
                )
            ).select(F.lit(c).alias("column"), "q", "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed and empty bins are kept."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    m = rng.select("lo").scalar()
    big_m = rng.select("hi").scalar()
    w = (big_m - m) / F.lit(float(bins))
    b = F.when(w == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("x") - m) / w), F.lit(bins - 1))).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (m + F.col("bin") * w).alias("lower"),
        (m + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
    ).orderBy("bin")


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per group."""
    names = ("q1", "median", "q3")
    quartiles = exact_quantiles(df, value, by, (0.25, 0.5, 0.75)).select(
        by, *[F.col("quantiles")[i].alias(name) for i, name in enumerate(names)])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    x, low, high = F.col("_x"), F.col("q1") - reach, F.col("q3") + reach
    # One row per group: Spark broadcasts it when its measured size allows.
    rows = df.select(by, F.col(value).cast("double").alias("_x")).filter(F.col(by).isNotNull()).join(quartiles, by, "left")
    return rows.groupBy(by, *names).agg(
        F.count(x).alias("n"),
        F.min(F.when(x >= low, x)).alias("lower_whisker"),
        F.max(F.when(x <= high, x)).alias("upper_whisker"),
        # A value lies outside the whiskers exactly when it lies outside the fences.
        F.count_if((x < low) | (x > high)).alias("outliers"),
    ).select(by, "n", *names, "lower_whisker", "upper_whisker", "outliers")


def date_span(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """First and last calendar date of each time column."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.to_date(c)).alias(f"a_{c}"), F.max(F.to_date(c)).alias(f"b_{c}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"a_{c}").alias("first_date"), F.col(f"b_{c}").alias("last_date"))
        for c in cols
    ]
    return wide.select(F.inline(F.array(*entries)))


def weekday_profile(df: DataFrame, ts: str) -> DataFrame:
    """Postings per calendar date, then per weekday (Monday 0) the days, mean and sample spread."""
    daily = df.groupBy(F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return (
        daily.groupBy(F.weekday("date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("n").alias("mean"), F.stddev_samp("n").alias("std"))
    )


def group_shares(df: DataFrame, group: str, item: str, count: str = "postings", share: str = "share_pct") -> DataFrame:
    """Count per (group, item) and each item's percentage of its group."""
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias(count))
    total = F.sum(count).over(Window.partitionBy(group))
    return counts.withColumn(share, F.col(count) * 100.0 / total)


def null_outliers(df: DataFrame, cols: Sequence[str], lo: float = 0.005, hi: float = 0.995) -> DataFrame:
    """Per column, values strictly outside the [lo, hi] interpolated quantiles become NULL."""
    found = _column_quantiles(df, cols, (lo, hi))
    bounds = found.agg(F.map_from_entries(F.collect_list(F.struct("column", "quantiles")))).scalar()

    def inside(c: str) -> Column:
        low, high = (F.try_element_at(bounds, F.lit(c))[i] for i in (0, 1))
        return F.when((F.col(c) < low) | (F.col(c) > high), F.lit(None)).otherwise(F.col(c))

    return df.withColumns({c: inside(c) for c in cols})
