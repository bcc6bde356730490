"""Market-dynamics jobs: snapshot files in, gap-filled daily vacancy and resume counts out.

The gap-filled daily table is materialized once per input root, because the
alignment, means, exports, decomposition and stationarity test all start
from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import presets
from marketlens.functions.columns import category_number, encode_code, is_truthy_flag
from marketlens.operators import reshape as R
from marketlens.operators import timeseries as T
from marketlens.sources.files import read_snapshots
from marketlens.sources.store import fresh_path, materialize, stage_dir
from marketlens.sources.tables import read_table
from marketlens.sources.writers import write_delimited

KEYS = ["date", "search", "area_id", "term", "label"]


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """One count per series and day, the latest snapshot of the day (stored stage)."""
    return materialize(spark, stage_dir(spark, root, "daily", ["count_snapshots"]),
                       lambda: T.load_snapshots(read_table(spark, root, "count_snapshots")))


def snapshot_load(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """One daily count per series, keeping the latest snapshot of each day."""
    if terms is not None:
        return T.load_snapshots(read_table(spark, root, "count_snapshots"), terms)
    return daily_counts(spark, root)


def import_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One count per series and day from a folder of saved snapshot files.

    The latest time of the day wins, then the greater count, then a set IT flag.
    """
    rows = read_snapshots(spark, folder)
    is_it = F.when(F.col("search") == "text", is_truthy_flag("label"))
    latest = rows.groupBy(*T.SERIES, F.to_date("taken_at").alias("date")).agg(
        F.max(F.struct("taken_at", "counts", is_it.alias("is_it"))).alias("_last"))
    return latest.select(*T.SERIES, "date", "_last.is_it", "_last.counts")


def missing_snapshot_days(spark: SparkSession, root: str, scope: str = "table") -> DataFrame:
    """Days without any snapshot, crossed with every series: the gap-filling work list."""
    return T.missing_dates(daily_counts(spark, root).select(*T.SERIES, "date"), scope)


def _gap_rows(spark: SparkSession, root: str) -> DataFrame:
    missing = missing_snapshot_days(spark, root)
    return T.with_missing_rows(daily_counts(spark, root), missing)


def filled_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled daily counts with their series label (stored stage)."""

    def build() -> DataFrame:
        daily = daily_counts(spark, root)
        filled = T.fill_gaps(T.with_missing_rows(daily, missing_snapshot_days(spark, root)))
        labels = daily.groupBy(*T.SERIES).agg(F.max_by("label", "date").alias("_series_label"))
        day_labels = daily.select(*T.SERIES, "date", F.col("label").alias("_day_label"))
        out = filled.join(day_labels, [*T.SERIES, "date"], "left").join(labels, T.SERIES, "left")
        return out.select(*T.SERIES, "date", F.coalesce("_day_label", "_series_label").alias("label"), "counts",
                          "filled")

    return materialize(spark, stage_dir(spark, root, "daily_filled", ["count_snapshots"]), build)


def daily_count_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide missing days of every series filled day by day."""
    return filled_daily(spark, root).select(*T.SERIES, "date", "counts", "filled")


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Missing days filled by linear interpolation over row positions."""
    return T.interpolate_linear(_gap_rows(spark, root))


def impute_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Missing days estimated from the four nearest observed days."""
    return T.impute_nearest(_gap_rows(spark, root))


def vacancy_resume_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy and resume daily counts of the same term side by side."""
    return T.align_kinds(filled_daily(spark, root), KEYS)


def vacancy_resume_long(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts with their kind and both measures on every row."""
    filled = filled_daily(spark, root)
    return T.long_counts(filled, T.align_kinds(filled, KEYS), KEYS)


def resumes_per_vacancy(spark: SparkSession, root: str) -> DataFrame:
    """Daily resumes per vacancy of each search term: how many job seekers compete for one opening.

    NULL where a side is missing or there are no vacancies that day.
    """
    aligned = vacancy_resume_alignment(spark, root)
    ratio = F.try_divide(F.col("resume_counts").cast("double"), F.col("vacancy_counts").cast("double"))
    return aligned.select(*KEYS, "vacancy_counts", "resume_counts",
                          F.when(F.col("vacancy_counts") > 0, ratio).alias("resumes_per_vacancy"))


def it_series(daily: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Daily counts of the IT category, its specializations, the IT roles and flagged text patterns."""
    roots = {"specialization": presets.IT_SPECIALIZATION_CATEGORY, "professional_role": presets.IT_PROFESSIONAL_ROLE_CATEGORY}
    of_it = taxonomy.filter(F.create_map(*[F.lit(x) for pair in roots.items() for x in pair])[F.col("kind")] == F.col("id"))
    members = of_it.select(F.col("kind").alias("search"), F.explode(
        F.concat(F.array("id"), F.coalesce("children.id", F.array().cast("array<string>")))).alias("term"))
    coded = daily.filter("search <> 'text'").join(members, ["search", "term"], "left_semi")
    return coded.select(*daily.columns).unionByName(daily.filter("search = 'text' and is_it"))


def it_market_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Daily vacancy and resume counts of the IT market alone, gaps filled from its own days."""

    def build() -> DataFrame:
        daily = it_series(daily_counts(spark, root), read_table(spark, root, "taxonomy"))
        return T.fill_gaps(T.with_missing_rows(daily, T.missing_dates(daily)))

    filled = materialize(spark, stage_dir(spark, root, "daily_filled_it", ["count_snapshots", "taxonomy", "search_patterns"]), build)
    return T.align_kinds(filled, ["date", "search", "area_id", "term"])


def mean_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily vacancy and resume count of each series."""
    return T.mean_counts(filled_daily(spark, root))


def daily_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every series for the next two weeks, with a test on the last two known ones."""
    return T.forecast(daily_count_gap_fill(spark, root))


def taxonomy_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Specialization and role trees as one row per category and per child."""
    return R.flatten_taxonomy(read_table(spark, root, "taxonomy"))


def area_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Leaf areas: region cities, or the region itself without cities."""
    return R.flatten_areas(read_table(spark, root, "areas"))


def labelled_long_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long daily counts with category label, level and category code."""
    long = vacancy_resume_long(spark, root)
    # An id can be both a category and a leaf of another one; the category comes first.
    flat = taxonomy_flatten(spark, root).groupBy(F.col("kind").alias("_tree"), F.col("id").alias("_id")).agg(
        F.max_by(F.struct(F.col("category").alias("_category"), F.col("category_id").alias("_category_id"),
                          F.col("is_category").alias("_is_cat")), "is_category").alias("_label")).select("_tree", "_id", "_label.*")
    joined = long.join(flat, (F.col("search") == F.col("_tree")) & (F.col("term") == F.col("_id")), "left")
    text = F.col("search") == "text"
    return joined.select(
        *long.columns,
        F.when(~text, F.col("_category")).alias("category"),
        F.when(~text, F.when(F.col("_is_cat"), F.lit("category")).otherwise(F.lit("leaf"))).alias("level"),
        F.when(~text, F.col("_category_id")).alias("category_id"),
    )


def daily_counts_export(spark: SparkSession, root: str) -> DataFrame:
    """The market-dynamics job: gap-filled daily counts with categories, split by level.

    Writes the daily table, the category-series and leaf-series files (leaves
    with integer codes and ``id_cat``) and the mean daily counts file.
    """
    out = labelled_long_counts(spark, root)
    base = fresh_path(spark, root, "exports/daily_counts")
    out.write.parquet(f"{base}/daily")
    stored = spark.read.parquet(f"{base}/daily")
    write_delimited(stored.filter(F.col("level") == "category").drop("category_id"), f"{base}/category_series")
    leaf_code = F.when(F.col("search") == "specialization", encode_code("term")).otherwise(F.col("term").try_cast("bigint"))
    leaves = stored.filter(F.col("level") == "leaf").withColumn("id", leaf_code).withColumn(
        "id_cat", category_number("category_id"))
    write_delimited(leaves.drop("category_id"), f"{base}/leaf_series")
    write_delimited(mean_daily_counts(spark, root), f"{base}/mean_counts")
    return stored.drop("category_id")


def series_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly season and residual of each gap-filled series."""
    return T.decompose(filled_daily(spark, root))


def series_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every gap-filled series."""
    return T.stationarity(filled_daily(spark, root))


def search_pattern_build(spark: SparkSession, root: str, only_flagged: bool = False) -> DataFrame:
    """Text-search patterns from up to three alternative names."""
    return R.build_patterns(read_table(spark, root, "search_patterns"), only_flagged)


# SQL statements of the results above, over the input tables as views (DuckDB dialect).

SNAPSHOT_LOAD_SQL = """
SELECT kind, search, area_id, term, date, label,
       CASE WHEN search = 'text' THEN coalesce(lower(trim(label)) IN ('true', '1'), false) END AS is_it, counts
FROM (SELECT *, CAST(taken_at AS DATE) AS date,
             row_number() OVER (PARTITION BY kind, search, area_id, term, CAST(taken_at AS DATE)
                                ORDER BY taken_at DESC, counts DESC NULLS LAST, file_name DESC) AS r
      FROM count_snapshots) WHERE r = 1
"""

MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT kind, search, area_id, term, date FROM ({SNAPSHOT_LOAD_SQL})),
span AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM d),
gaps AS (SELECT CAST(day AS DATE) AS date FROM span WHERE CAST(day AS DATE) NOT IN (SELECT date FROM d))
SELECT s.kind, s.search, s.area_id, s.term, g.date
FROM (SELECT DISTINCT kind, search, area_id, term FROM d) s, gaps g
"""

AREA_FLATTEN_SQL = """
SELECT coalesce(c.id, r.id) AS area_id, coalesce(c.name, r.name) AS area_name, r.id AS region_id
FROM areas r LEFT JOIN (SELECT id AS rid, unnest(areas) AS c FROM areas) k ON k.rid = r.id
"""

TAXONOMY_FLATTEN_SQL = """
SELECT DISTINCT kind, id, name, id AS category_id, printf('%02d-%s', CAST(id AS INTEGER), name) AS category,
       true AS is_category FROM taxonomy
UNION ALL
SELECT kind, id, min_by(name, category_id), min(category_id),
       min_by(category, category_id), false
FROM (SELECT t.kind, c.id, c.name, t.id AS category_id,
             printf('%02d-%s', CAST(t.id AS INTEGER), t.name) AS category
      FROM (SELECT kind, id, name, unnest(children) AS c FROM taxonomy) t)
GROUP BY kind, id
"""

SEARCH_PATTERN_BUILD_SQL = """
WITH p AS (SELECT NULLIF(trim(name1), '') AS a, NULLIF(trim(name2), '') AS b, NULLIF(trim(name3), '') AS c,
                  coalesce(lower(trim(is_it)) IN ('true', '1'), false) AS is_it FROM search_patterns)
SELECT CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN '(' || a || ') OR (' || b || ') OR (' || c || ')'
            WHEN b IS NOT NULL THEN '(' || a || ') OR (' || b || ')'
            WHEN c IS NOT NULL THEN a || ' OR (' || c || ')'
            ELSE a END AS pattern,
       list_filter([a, b, c], lambda x: x IS NOT NULL) AS alternatives, is_it
FROM p
"""

_GAP_ROWS_SQL = f"""
SELECT kind, search, area_id, term, date, counts FROM ({SNAPSHOT_LOAD_SQL})
UNION ALL
SELECT kind, search, area_id, term, date, NULL FROM ({MISSING_SNAPSHOT_DAYS_SQL})
"""

INTERPOLATE_LINEAR_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         CASE WHEN counts IS NOT NULL THEN row_number() OVER w END AS krn
  FROM ({_GAP_ROWS_SQL}) WINDOW w AS (PARTITION BY kind, search, area_id, term ORDER BY date)),
n AS (
  SELECT *,
    last_value(counts IGNORE NULLS) OVER (PARTITION BY kind, search, area_id, term ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(krn IGNORE NULLS) OVER (PARTITION BY kind, search, area_id, term ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pr,
    first_value(counts IGNORE NULLS) OVER (PARTITION BY kind, search, area_id, term ORDER BY date
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(krn IGNORE NULLS) OVER (PARTITION BY kind, search, area_id, term ORDER BY date
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nr
  FROM r)
SELECT kind, search, area_id, term, date,
       CAST(coalesce(counts, CASE WHEN pv IS NOT NULL AND nv IS NOT NULL
                                  THEN pv + (nv - pv) * (rn - pr) / (nr - pr) END, pv, nv) AS DOUBLE) AS counts
FROM n
"""

IMPUTE_NEAREST_SQL = f"""
WITH gaps AS ({MISSING_SNAPSHOT_DAYS_SQL}),
obs AS (SELECT kind, search, area_id, term, date AS d, counts FROM ({SNAPSHOT_LOAD_SQL}) WHERE counts IS NOT NULL),
near AS (
  SELECT g.kind, g.search, g.area_id, g.term, g.date, o.counts, abs(datediff('day', o.d, g.date)) AS dist,
         row_number() OVER (PARTITION BY g.kind, g.search, g.area_id, g.term, g.date
                            ORDER BY abs(datediff('day', o.d, g.date)), o.d) AS k
  FROM gaps g LEFT JOIN obs o
    ON o.kind = g.kind AND o.search = g.search AND o.area_id = g.area_id AND o.term = g.term)
SELECT kind, search, area_id, term, date,
       sum(counts / dist) FILTER (WHERE k <= 4) / sum(1.0 / dist) FILTER (WHERE k <= 4) AS counts
FROM near GROUP BY kind, search, area_id, term, date
"""

# The gap-filling recurrence as a recursive query: each step fills the next
# missing day of every series from the points known so far (observed and
# already filled), kept as a list per series.
DAILY_COUNT_GAP_FILL_SQL = f"""
WITH RECURSIVE
daily AS ({SNAPSHOT_LOAD_SQL}),
gaps AS ({MISSING_SNAPSHOT_DAYS_SQL}),
init AS (
  SELECT s.kind, s.search, s.area_id, s.term,
         coalesce((SELECT list({{'d': datediff('day', DATE '1970-01-01', o.date), 'v': CAST(o.counts AS DOUBLE)}})
                   FROM daily o WHERE o.kind = s.kind AND o.search = s.search AND o.area_id = s.area_id
                     AND o.term = s.term AND o.counts IS NOT NULL), []) AS known,
         (SELECT list(datediff('day', DATE '1970-01-01', g.date) ORDER BY g.date) FROM gaps g
          WHERE g.kind = s.kind AND g.search = s.search AND g.area_id = s.area_id AND g.term = s.term) AS gap_days
  FROM (SELECT DISTINCT kind, search, area_id, term FROM daily) s),
rec AS (
  SELECT kind, search, area_id, term, 1 AS i, known, gap_days, CAST(NULL AS DOUBLE) AS val, NULL::INTEGER AS day
  FROM init
  UNION ALL
  SELECT kind, search, area_id, term, i + 1,
         CASE WHEN nv IS NULL THEN known ELSE list_append(known, {{'d': g, 'v': nv}}) END, gap_days, nv, g
  FROM (
    SELECT *, round_even(round((lin + knn) / 2, 9), 0) AS nv FROM (
      SELECT r.*, r.gap_days[r.i] AS g,
        (CASE WHEN list_last(list_filter(list_sort(r.known), lambda x: x.d < r.gap_days[r.i])) IS NULL
              THEN list_first(list_filter(list_sort(r.known), lambda x: x.d > r.gap_days[r.i])).v
              WHEN list_first(list_filter(list_sort(r.known), lambda x: x.d > r.gap_days[r.i])) IS NULL
              THEN list_last(list_filter(list_sort(r.known), lambda x: x.d < r.gap_days[r.i])).v
              ELSE (list_last(list_filter(list_sort(r.known), lambda x: x.d < r.gap_days[r.i])).v
                    + list_first(list_filter(list_sort(r.known), lambda x: x.d > r.gap_days[r.i])).v) / 2 END) AS lin,
        list_sum(list_transform(list_slice(list_sort(list_transform(r.known, lambda x: {{'dist': abs(x.d - r.gap_days[r.i]), 'd': x.d, 'v': x.v}})), 1, 4), lambda y: y.v / y.dist))
          / list_sum(list_transform(list_slice(list_sort(list_transform(r.known, lambda x: {{'dist': abs(x.d - r.gap_days[r.i]), 'd': x.d, 'v': x.v}})), 1, 4), lambda y: 1.0 / y.dist)) AS knn
      FROM rec r WHERE r.i <= len(r.gap_days)))
)
SELECT kind, search, area_id, term, date, counts, false AS filled FROM daily
UNION ALL
SELECT kind, search, area_id, term, DATE '1970-01-01' + day, CAST(val AS BIGINT), true FROM rec WHERE i > 1
"""

_FILLED_WITH_LABELS_SQL = f"""
WITH f AS ({DAILY_COUNT_GAP_FILL_SQL}),
d AS ({SNAPSHOT_LOAD_SQL}),
s AS (SELECT kind, search, area_id, term, max_by(label, date) AS series_label FROM d
      GROUP BY kind, search, area_id, term)
SELECT f.kind, f.search, f.area_id, f.term, f.date, coalesce(d.label, s.series_label) AS label, f.counts, f.filled
FROM f LEFT JOIN d USING (kind, search, area_id, term, date) LEFT JOIN s USING (kind, search, area_id, term)
"""

MEAN_DAILY_COUNTS_SQL = f"""
SELECT search, area_id, term, label,
       CAST(round_even(avg(counts) FILTER (WHERE kind = 'vacancy'), 0) AS BIGINT) AS vacancy_mean,
       CAST(round_even(avg(counts) FILTER (WHERE kind = 'resume'), 0) AS BIGINT) AS resume_mean
FROM ({_FILLED_WITH_LABELS_SQL}) GROUP BY search, area_id, term, label
"""

VACANCY_RESUME_ALIGNMENT_SQL = f"""
WITH f AS ({_FILLED_WITH_LABELS_SQL}),
v AS (SELECT * FROM f WHERE kind = 'vacancy'), r AS (SELECT * FROM f WHERE kind = 'resume')
SELECT coalesce(v.date, r.date) AS date, coalesce(v.search, r.search) AS search,
       coalesce(v.area_id, r.area_id) AS area_id, coalesce(v.term, r.term) AS term,
       coalesce(v.label, r.label) AS label, v.counts AS vacancy_counts, r.counts AS resume_counts
FROM v FULL OUTER JOIN r
  ON v.date IS NOT DISTINCT FROM r.date AND v.search IS NOT DISTINCT FROM r.search
 AND v.area_id IS NOT DISTINCT FROM r.area_id AND v.term IS NOT DISTINCT FROM r.term
 AND v.label IS NOT DISTINCT FROM r.label
"""

SERIES_DECOMPOSITION_SQL = f"""
WITH f AS (SELECT * FROM ({DAILY_COUNT_GAP_FILL_SQL})),
ok AS (SELECT kind, search, area_id, term FROM f GROUP BY ALL HAVING count(*) >= 14 AND count(counts) = count(*)),
t AS (
  SELECT f.kind, f.search, f.area_id, f.term, f.date, f.counts,
         (row_number() OVER w - 1) % 7 AS phase,
         CASE WHEN count(*) OVER m = 7 THEN avg(counts) OVER m END AS trend
  FROM f JOIN ok USING (kind, search, area_id, term)
  WINDOW w AS (PARTITION BY kind, search, area_id, term ORDER BY date),
         m AS (PARTITION BY kind, search, area_id, term ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT kind, search, area_id, term, phase, avg(counts - trend) AS m FROM t GROUP BY ALL),
pm AS (SELECT kind, search, area_id, term, avg(m) AS mm FROM p GROUP BY ALL)
SELECT t.kind, t.search, t.area_id, t.term, t.date, t.counts, t.trend, p.m - pm.mm AS seasonal,
       CASE WHEN t.trend IS NOT NULL THEN t.counts - t.trend - (p.m - pm.mm) END AS resid
FROM t JOIN p USING (kind, search, area_id, term, phase) JOIN pm USING (kind, search, area_id, term)
"""

RESUMES_PER_VACANCY_SQL = f"""
SELECT *, CASE WHEN vacancy_counts > 0 THEN CAST(resume_counts AS DOUBLE) / vacancy_counts END
         AS resumes_per_vacancy
FROM ({VACANCY_RESUME_ALIGNMENT_SQL})
"""

VACANCY_RESUME_LONG_SQL = f"""
SELECT f.kind, f.date, f.search, f.area_id, f.term, f.label, a.vacancy_counts, a.resume_counts
FROM ({_FILLED_WITH_LABELS_SQL}) f LEFT JOIN ({VACANCY_RESUME_ALIGNMENT_SQL}) a
  ON f.date IS NOT DISTINCT FROM a.date AND f.search IS NOT DISTINCT FROM a.search
 AND f.area_id IS NOT DISTINCT FROM a.area_id AND f.term IS NOT DISTINCT FROM a.term
 AND f.label IS NOT DISTINCT FROM a.label
"""

DAILY_COUNTS_EXPORT_SQL = f"""
SELECT l.*, CASE WHEN l.search <> 'text' THEN t.category END AS category,
       CASE WHEN l.search <> 'text' THEN CASE WHEN t.is_category THEN 'category' ELSE 'leaf' END END AS level
FROM ({VACANCY_RESUME_LONG_SQL}) l LEFT JOIN ({TAXONOMY_FLATTEN_SQL}) t ON t.kind = l.search AND t.id = l.term
"""
