"""Market reports: regions, employers, salaries by currency, skills asked for together, and what schools cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import upper_first, whole_number
from marketlens.operators import postings as P
from marketlens.operators import profile as A
from marketlens.plans import matching
from marketlens.plans.employers import consolidated_employers
from marketlens.plans.postings import master_postings, prepared_postings, salary_outliers_nulled, title_skill_profile
from marketlens.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)


def with_region(postings: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``region_id`` and ``region_name`` of each posting's ``area_id``.

    An area that is a region itself stands for itself, a city for the region
    that lists it (the smallest id if several do); others get NULL.
    """
    region = [F.col("id").alias("region_id"), F.col("name").alias("region_name")]
    own = areas.select(F.col("id").alias("_area"), F.lit(0).alias("_far"), *region)
    cities = areas.select(F.explode("areas.id").alias("_area"), F.lit(1).alias("_far"), *region)
    regions = own.unionByName(cities).groupBy("_area").agg(F.min(F.struct("_far", "region_id", "region_name")).alias("_region"))
    joined = postings.join(regions, F.col("area_id") == F.col("_area"), "left")
    return joined.select(*postings.columns, "_region.region_id", "_region.region_name")


def regional_market(postings: DataFrame, areas: DataFrame) -> DataFrame:
    """Postings, employers, salary quartiles and leading title of each region (one NULL region for the rest)."""
    rows = with_region(postings, areas)
    quartiles = F.percentile(F.col("salary_min").cast("double"), F.array(*[F.lit(q) for q in QUARTILES]))
    per = rows.groupBy("region_id", "region_name").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("employer_id").alias("employers"), quartiles.alias("_q"))
    titles = rows.filter(F.col("name_part1").isNotNull()).groupBy(F.col("region_id").alias("_region"), "name_part1").agg(
        F.count(F.lit(1)).alias("_n"))
    top = titles.groupBy("_region").agg(
        F.sum("_n").alias("_titled"), F.min(F.struct((-F.col("_n")).alias("less"), F.col("name_part1").alias("title"))).alias("_top"))
    return per.join(top, F.col("region_id").eqNullSafe(F.col("_region")), "left").select(
        "region_id", "region_name", "postings", "employers",
        F.get("_q", 0).alias("salary_q1"), F.get("_q", 1).alias("salary_median"), F.get("_q", 2).alias("salary_q3"),
        F.col("_top.title").alias("top_title"), (F.col("_top.less") * -100.0 / F.col("_titled")).alias("top_title_pct"),
    )


def regional_market_report(spark: SparkSession, root: str) -> DataFrame:
    """The labour market by region, with cities counted in their region."""
    return regional_market(prepared_postings(spark, root), read_table(spark, root, "areas"))


def top_employers_and_places(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` employers, regions and cities with most postings."""
    rows = with_region(prepared_postings(spark, root), read_table(spark, root, "areas"))
    fields = {"employer": "employer_name", "area": "area_name", "region": "region_name"}
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(c).alias("value")) for field, c in fields.items()])))
    counts = long.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("postings"))
    return A.top_per_group(counts, "field", "value", "postings", k, rank="rank").select("field", "rank", "value", "postings")


def postings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Number of postings created on each calendar day."""
    days = prepared_postings(spark, root).select(F.to_date("created_at").alias("date"))
    return days.groupBy("date").agg(F.count(F.lit(1)).alias("postings"))


def employer_posting_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each hiring employer's open vacancies that the master holds, least covered first."""
    hiring = consolidated_employers(spark, root).filter(F.col("open_vacancies") > 0).groupBy("employer_id").agg(
        F.max("open_vacancies").alias("open_vacancies"))
    decoded = P.decode_nested(master_postings(spark, root).select("employer"), ["employer"])
    stored = decoded.groupBy(whole_number(F.col("employer.id")).alias("employer_id")).agg(F.count(F.lit(1)).alias("stored"))
    out = hiring.join(stored, "employer_id", "left").withColumn("stored", F.coalesce("stored", F.lit(0).cast("bigint")))
    return out.select("employer_id", "open_vacancies", "stored", (F.col("stored") / F.col("open_vacancies")).alias("coverage")).orderBy(
        F.col("coverage").asc(), F.col("open_vacancies").desc(), F.col("employer_id").asc())


def salary_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of both gross salary bounds in each currency; amounts are not converted."""
    paid = prepared_postings(spark, root).filter("salary_min is not null or salary_max is not null")

    def described(c: str):
        x = F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("bound"), F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES])).alias("q"), F.max(x).alias("max"))

    wide = paid.groupBy("currency").agg(described("salary_min").alias("_lower"), described("salary_max").alias("_upper"))
    return wide.select("currency", F.inline(F.array("_lower", "_upper"))).select(
        "currency", "bound", "count", "mean", "std", "min",
        F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q75"), "max")


def bounds_distribution(salaries: DataFrame, bins: int = 100) -> DataFrame:
    """Box-plot numbers and equal-width histogram of ``salary_min`` and ``salary_max``, one row each."""
    names = ["salary_min", "salary_max"]
    values = salaries.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot([], names, "bound", "value")
    values = values.filter(F.col("value").isNotNull())
    ends = values.groupBy("bound").agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    width = F.col("highest") - F.col("lowest")
    place = F.when(width == 0, 0).otherwise(F.least(F.floor((F.col("value") - F.col("lowest")) * bins / F.nullif(width, F.lit(0.0))), F.lit(bins - 1)))
    counts = values.join(ends, "bound").groupBy("bound", place.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    filled = counts.groupBy("bound").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_n")).select(
        "bound", F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: F.coalesce(F.col("_n")[b], F.lit(0).cast("bigint"))).alias("histogram"))
    both = salaries.sparkSession.createDataFrame([(c,) for c in names], "bound string")
    out = both.join(A.box_stats(values, "value", "bound"), "bound", "left").join(ends, "bound", "left").join(filled, "bound", "left")
    return out.select(
        "bound", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "lowest", "q1", "median", "q3", "highest",
        "lower_whisker", "upper_whisker", F.coalesce("outliers", F.lit(0).cast("bigint")).alias("outliers"), "histogram")


def salary_bounds_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of both gross salary bounds once extreme values are blanked out."""
    return bounds_distribution(salary_outliers_nulled(spark, root))


def associations(postings: DataFrame, tags: str) -> DataFrame:
    """Pairs of different tags that postings list together, and how much more often than chance (``lift``).

    Pairs are formed inside each posting's own short list and counted before
    the shuffle.
    """
    lists = postings.select(F.array_sort(F.array_distinct(F.array_compact(tags))).alias("s")).filter(F.size("s") > 0)
    singles = lists.select(F.explode("s").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    total = lists.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    pairs = lists.select(F.posexplode("s").alias("at", "a"), "s").select(
        "a", F.explode(F.slice("s", F.col("at") + 2, F.size("s"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    first = singles.select(F.col("tag").alias("a"), F.col("n").alias("postings_a"))
    second = singles.select(F.col("tag").alias("b"), F.col("n").alias("postings_b"))
    lift = F.col("together").cast("double") * total / (F.col("postings_a").cast("double") * F.col("postings_b"))
    return together.join(first, "a").join(second, "b").select(
        F.col("a").alias("skill_a"), F.col("b").alias("skill_b"), "together", "postings_a", "postings_b", lift.alias("lift"))


def skill_associations(spark: SparkSession, root: str) -> DataFrame:
    """Skills that employers ask for together."""
    return associations(prepared_postings(spark, root), "key_skills_name")


def title_coverage(profile: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of each title's skill demand that each school's matched courses cover."""
    taught = matches.filter("name_type = 'key_skill' and course_id is not null and school is not null")
    rows = profile.select("title", "skill", "share_pct", upper_first("skill").alias("name")).join(
        taught.select("name", "school", "course_id").distinct(), "name")
    skills = rows.select("title", "school", "skill", "share_pct").distinct().groupBy("title", "school").agg(
        F.count(F.lit(1)).alias("skills"), F.sum("share_pct").alias("coverage_pct"))
    courses = rows.groupBy("title", "school").agg(F.count_distinct("course_id").alias("courses"))
    return skills.join(courses, ["title", "school"]).select("title", "school", "skills", "courses", "coverage_pct")


def school_title_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which schools teach what employers ask for in the top titles."""
    return title_coverage(title_skill_profile(spark, root), matching.catalogue_matching(spark, root))


#: Fields that postings with comparable salaries share, closest comparison first.
COMPARABLE = (("name_part1", "experience_name", "area_name"), ("name_part1", "experience_name"), ("name_part1",),
              ("area_name", "experience_name"), ("experience_name",))


def estimate_salaries(postings: DataFrame, min_postings: int = 20) -> DataFrame:
    """Expected ``salary_min`` of each posting: the median of the most similar postings that state one.

    Similar postings share the fields of the first entry of ``COMPARABLE`` with at
    least ``min_postings`` stated salaries, else the median of all counts.
    Postings whose id is divisible by 5 are held out: nothing is learnt from them.
    """
    rows = postings.withColumn("held_out", F.col("id") % 5 == 0).withColumn("stated", F.col("salary_min").cast("double"))
    known = rows.filter("not held_out and stated is not null")
    medians = []
    for level, fields in enumerate(COMPARABLE):
        groups = known.groupBy(*fields).agg(F.median("stated").alias(f"_m{level}"), F.count("stated").alias("_n"))
        rows = rows.join(groups.filter(F.col("_n") >= min_postings).drop("_n"), list(fields), "left")
        medians.append(F.col(f"_m{level}"))
    overall = known.agg(F.median("stated").alias("m")).select("m").scalar()
    expected = F.coalesce(*medians, overall)
    return rows.select("id", "stated", "held_out", F.when(expected.isNotNull(), F.greatest(expected, F.lit(0.0))).alias("estimate"))


def salary_estimation(spark: SparkSession, root: str) -> DataFrame:
    """Estimated gross starting salary of every posting, extreme stated salaries left out."""
    fields = ["id", "name_part1", "experience_name", "area_name", "salary_min", "salary_max"]
    return estimate_salaries(A.null_outliers(prepared_postings(spark, root).select(*fields), ["salary_min", "salary_max"]))
