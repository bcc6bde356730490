"""Posting jobs: consolidate shard rows into the master, prepare it, and analyse it.

The master and the prepared table are materialized once per input root and
code version, so the many analytics that start from them read Parquet
instead of re-running the window and the decoding.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import presets
from marketlens.functions.columns import category_number, default_if_null, encode_code, upper_first
from marketlens.operators import postings as P
from marketlens.operators import profile as A
from marketlens.operators import reshape as R
from marketlens.sources.store import fresh_path, materialize, read_version, stage_dir, version_stage, work_dir
from marketlens.sources.tables import read_table
from marketlens.sources.writers import write_delimited


# ------------------------------------------------------------------ stages


def shard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Shard rows with whole-number ids and a title, from shards above the size floor."""
    return P.with_posting_id(P.valid_shards(read_table(spark, root, "postings_raw")))


def master_postings(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated master, one row per posting id, as the version saved for the current shard rows."""
    return version_stage(
        spark, work_dir(spark, root, "master"), stage_dir(spark, root, "master", ["postings_raw"]),
        lambda: P.consolidate_postings(shard_rows(spark, root)))


def prepared_postings(spark: SparkSession, root: str) -> DataFrame:
    """The clean posting table (stored stage, nested types intact), plus employer id, area id and currency."""
    return materialize(
        spark, stage_dir(spark, root, "prepared", ["postings_raw"]),
        lambda: P.prepare_postings(master_postings(spark, root), keep=["employer_id", "area_id", "currency"]),
    )


def it_members(spark: SparkSession, root: str) -> DataFrame:
    """The IT specialization ids of the taxonomy."""
    return P.it_members(read_table(spark, root, "taxonomy"))


def recoded_postings(spark: SparkSession, root: str) -> DataFrame:
    """Prepared postings with the IT flag and IT specializations recoded."""
    classified = P.classify_by_tags(prepared_postings(spark, root), it_members(spark, root))
    return P.recode_tags(classified)


# ------------------------------------------------------------------ consolidation


def posting_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """Combine all shard rows into the master posting table and save it as a new version.

    Earlier versions stay readable; the newest complete version is returned.
    Unchanged input files give no further version.
    """
    master_postings(spark, root)
    return read_version(spark, work_dir(spark, root, "master"))


def blank_cells_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw shard rows with empty, blank and ``[]`` text cells made NULL."""
    out = P.blank_cells_to_null(read_table(spark, root, "postings_raw"))
    return out.select("shard", "shard_bytes", "fetched_at", "id", "name", "salary", "key_skills", "languages",
                      "description", "published_at", "url", "counters")


def decode_nested_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every shard row with its Python-literal fields decoded into structs and arrays."""
    raw = read_table(spark, root, "postings_raw").select("shard", "id", *presets.NESTED_COLUMNS)
    return P.decode_nested(raw)


def posting_title_split(spark: SparkSession, root: str) -> DataFrame:
    """Normalized main title and bracketed qualifier of each master posting."""
    return P.split_title(master_postings(spark, root)).select("id", "name_part1", "name_part2")


def posting_salary_gross(spark: SparkSession, root: str) -> DataFrame:
    """Gross salary bounds of each master posting."""
    m = P.decode_nested(master_postings(spark, root), ["salary"])
    return P.gross_salary(m).select("id", "salary_min", "salary_max")


def posting_times(spark: SparkSession, root: str) -> DataFrame:
    """Publication and creation times of master postings as wall-clock timestamps."""
    return P.parse_posting_times(master_postings(spark, root)).select("id", "published_at", "created_at")


def posting_name_projection(spark: SparkSession, root: str) -> DataFrame:
    """Names and ids of the decoded nested fields of master postings."""
    m = P.decode_nested(master_postings(spark, root), ["employer", "area", "experience", "key_skills",
                                                       "specializations", "languages"])
    return P.project_names(m).select("id", "employer_name", "area_name", "experience_name", "key_skills_name",
                                     "specializations_name", "specializations_id", "languages_name")


def incomplete_postings(spark: SparkSession, root: str, how: str = "all") -> DataFrame:
    """Master postings whose detail fields are all (or any) missing."""
    return P.incomplete_rows(master_postings(spark, root), how).select("id", "missing")


def posting_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """Shard rows with ids recovered from the posting URL where the id text is unusable."""
    raw = read_table(spark, root, "postings_raw")
    return raw.select("shard", F.col("id").alias("raw_id"), "url", P.repair_ids(raw).alias("repaired_id"))


# ------------------------------------------------------------------ preparation and tagging


def posting_preparation(spark: SparkSession, root: str) -> DataFrame:
    """The clean posting table that all posting analytics read."""
    return prepared_postings(spark, root).select(*P.PREPARED_COLUMNS)


def it_posting_classification(spark: SparkSession, root: str) -> DataFrame:
    """IT flag of each prepared posting from the share of IT specializations."""
    return P.classify_by_tags(prepared_postings(spark, root), it_members(spark, root)).select("id", "is_it")


def it_tag_recoding(spark: SparkSession, root: str) -> DataFrame:
    """Specializations of IT postings recoded onto their IT equivalents."""
    return recoded_postings(spark, root).select("id", "specializations_id")


def excluded_role_filter(spark: SparkSession, root: str, block_list: DataFrame | None = None) -> DataFrame:
    """Prepared postings without a blocked professional role (postings without a role stay)."""
    kept = P.exclude_values(prepared_postings(spark, root), "professional_roles_id", P.blocked_roles(spark, block_list))
    return kept.select("id", "professional_roles_id")


def _category_of_child(spark: SparkSession, root: str) -> DataFrame:
    tax = read_table(spark, root, "taxonomy").filter(F.col("kind") == "specialization")
    # A child listed under several categories belongs to the smallest one.
    return tax.select(F.col("id").alias("_cat"), F.explode("children").alias("c")).groupBy(F.col("c.id").alias("_child")).agg(
        F.min(category_number(F.col("_cat"))).alias("_id_cat"))


def skill_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per posting, IT specialization and skill, with integer codes."""
    recoded = recoded_postings(spark, root)
    members = it_members(spark, root)
    specs = recoded.select("id", "key_skills_name", F.explode("specializations_id").alias("spec"))
    # Filter to member specializations between the two explodes.
    specs = specs.join(members, F.col("spec") == F.col("member"), "left_semi")
    facts = specs.select("id", "spec", F.explode("key_skills_name").alias("skill")).filter(F.col("skill").isNotNull())
    facts = facts.join(_category_of_child(spark, root), F.col("spec") == F.col("_child"), "left")
    return facts.select(
        "id",
        F.col("skill").alias("key_skills_name"),
        encode_code("spec").alias("specializations_id"),
        F.coalesce(F.col("_id_cat"), category_number("spec")).alias("id_cat"),
    )


def skill_fact_export(spark: SparkSession, root: str) -> DataFrame:
    """Skill facts for the dashboard, also written as a semicolon-separated UTF-8 file."""
    base = fresh_path(spark, root, "exports/skill_facts")
    skill_facts(spark, root).write.parquet(f"{base}/table")
    facts = spark.read.parquet(f"{base}/table")
    write_delimited(facts, f"{base}/file")
    return facts


def specialization_skills(postings: DataFrame, taxonomy: DataFrame, codes: Iterable[str]) -> DataFrame:
    """One row per posting, chosen specialization and skill, with the posting's title, salary and experience."""
    labels = R.flatten_taxonomy(taxonomy).filter("kind = 'specialization' and not is_category").select(
        F.col("id").alias("specialization_id"), F.col("name").alias("specialization_name"), "category")
    rows = postings.withColumn("specialization_id", F.explode("specializations_id")).filter(
        F.col("specialization_id").isin(list(codes)))
    skills = rows.withColumn("skill", F.explode("key_skills_name")).filter(F.col("skill").rlike(r"(?U)\S"))
    return skills.join(labels, "specialization_id", "left").select(
        "id", "name_part1", "salary_min", "salary_max", "experience_name", "specialization_id", "specialization_name",
        "category", "skill", "is_it")


def specialization_skill_extract(spark: SparkSession, root: str,
                                 codes: Iterable[str] = presets.STUDIED_SPECIALIZATIONS) -> DataFrame:
    """Skills asked for in chosen specializations, also written as a semicolon-separated file."""
    base = fresh_path(spark, root, "exports/specialization_skills")
    specialization_skills(recoded_postings(spark, root), read_table(spark, root, "taxonomy"), codes).write.parquet(f"{base}/table")
    rows = spark.read.parquet(f"{base}/table")
    write_delimited(rows, f"{base}/file")
    return rows


def flat_postings(spark: SparkSession, root: str, block_list: DataFrame | None = None) -> DataFrame:
    """Prepared postings without blocked roles, list columns joined with ``|``."""
    recoded = recoded_postings(spark, root)
    kept = P.exclude_values(recoded, "professional_roles_id", P.blocked_roles(spark, block_list))
    joined = {c: F.array_join(c, "|") for c in ("key_skills_name", "specializations_id", "specializations_name",
                                                 "languages_name")}
    return kept.select(
        "id", "name", "name_part1", "name_part2", "salary_min", "salary_max", "published_at", "employer_name",
        "area_name", "experience_name", joined["key_skills_name"].alias("key_skills_name"),
        joined["specializations_id"].alias("specializations_id"),
        joined["specializations_name"].alias("specializations_name"), "professional_roles_id",
        joined["languages_name"].alias("languages_name"),
    )


def flat_posting_export(spark: SparkSession, root: str, encoding: str = "utf-8") -> DataFrame:
    """Prepared postings without blocked roles as a flat ``;``-separated file (UTF-8 or windows-1251)."""
    flat = flat_postings(spark, root)
    path = fresh_path(spark, root, f"exports/flat_postings_{encoding}")
    write_delimited(flat, path, encoding=encoding)
    return flat


def salary_bounds_long(spark: SparkSession, root: str) -> DataFrame:
    """The two gross salary bounds of each prepared posting as (bound, value) rows."""
    p = prepared_postings(spark, root)
    return p.unpivot("id", ["salary_min", "salary_max"], "bound", "value")


# ------------------------------------------------------------------ analytics


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, filled, null and distinct counts of every prepared column."""
    return A.profile_columns(prepared_postings(spark, root).select(*P.PREPARED_COLUMNS))


def salary_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of both salary bounds."""
    return A.describe_numeric(prepared_postings(spark, root), ["salary_min", "salary_max"])


def title_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Postings per normalized main title."""
    return A.value_counts(prepared_postings(spark, root), "name_part1", "postings").withColumnRenamed(
        "name_part1", "title"
    )


def skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each key skill over all prepared postings."""
    return A.tag_counts(prepared_postings(spark, root), "key_skills_name", "skill", "occurrences")


def salary_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of the lower gross salary bound."""
    return A.histogram(prepared_postings(spark, root), "salary_min", bins)


def salary_box_by_experience(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the lower salary bound per experience level."""
    p = prepared_postings(spark, root).filter(F.col("salary_min").isNotNull())
    p = p.withColumn("experience_name", default_if_null("experience_name", presets.DEFAULT_EXPERIENCE))
    return A.box_stats(p, "salary_min", "experience_name")


def posting_date_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last date of the publication and creation times."""
    return A.date_span(prepared_postings(spark, root), ["published_at", "created_at"])


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of daily posting counts per weekday (Monday is 0)."""
    p = prepared_postings(spark, root).filter(F.col("name").isNotNull())
    return A.weekday_profile(p, "published_at")


def experience_shares_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Share of each experience level among the postings of each main title."""
    p = prepared_postings(spark, root).filter(F.col("name_part1").isNotNull())
    p = p.select(F.col("name_part1").alias("title"),
                 default_if_null("experience_name", presets.DEFAULT_EXPERIENCE).alias("experience_name"))
    return A.group_shares(p, "title", "experience_name")


def top_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent main titles, ranked."""
    counts = title_value_counts(spark, root)
    return A.top_values(counts, "title", "postings", k, rank="rank").select("rank", "title", "postings")


def top_title_postings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Prepared postings whose main title is among the ``k`` most frequent."""
    top = top_titles(spark, root, k).select(F.col("title").alias("name_part1"))
    p = prepared_postings(spark, root)
    return p.join(F.broadcast(top), "name_part1", "left_semi").select("id", "name_part1", "salary_min", "salary_max")


def title_skill_profile(spark: SparkSession, root: str, top_groups: int = 10, top_tags: int = 20,
                        min_pct: float = 1.5) -> DataFrame:
    """Shares of the globally top skills within each top title, above a minimum share."""
    p = prepared_postings(spark, root)
    titles = top_titles(spark, root, top_groups).select(F.col("title").alias("name_part1"))
    skills = A.top_values(skill_counts(spark, root), "skill", "occurrences", top_tags).select("skill")
    rows = p.join(F.broadcast(titles), "name_part1", "left_semi").select(
        F.col("name_part1").alias("title"), F.explode("key_skills_name").alias("skill")
    )
    counts = rows.join(F.broadcast(skills), "skill", "left_semi").groupBy("title", "skill").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy("title")
    first = counts.withColumn("_share", F.col("occurrences") * 100.0 / F.sum("occurrences").over(w))
    kept = first.filter(F.col("_share") > min_pct)
    return kept.withColumn("share_pct", F.col("occurrences") * 100.0 / F.sum("occurrences").over(w)).select(
        "title", "skill", "occurrences", "share_pct"
    )


def salary_outliers_nulled(spark: SparkSession, root: str) -> DataFrame:
    """Salary bounds outside the 0.5% and 99.5% quantiles blanked, every posting kept."""
    p = prepared_postings(spark, root).select("id", "salary_min", "salary_max")
    return A.null_outliers(p, ["salary_min", "salary_max"])


def salary_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of both salary bounds with bounded memory."""
    return A.approx_quantiles(prepared_postings(spark, root), ["salary_min", "salary_max"])


def demand_table(prepared: DataFrame, k: int = 20) -> DataFrame:
    """Top-k titles, specializations and skills as one ranked long table."""
    vac = A.value_counts(prepared, "name_part1", "counts").select(F.lit("vacancy").alias("name_type"),
                                                                   F.col("name_part1").alias("term"), "counts")
    spec = A.tag_counts(prepared, "specializations_name", "term", "counts").select(
        F.lit("specialization").alias("name_type"), "term", "counts")
    skill = A.tag_counts(prepared, "key_skills_name", "term", "counts").select(
        F.lit("key_skill").alias("name_type"), "term", "counts")
    ranked = A.top_per_group(vac.unionByName(spec).unionByName(skill), "name_type", "term", "counts", k)
    return ranked.select("name_type", F.col("position").cast("int").alias("position"),
                         upper_first("term").alias("name"), "counts")


def demand_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Ranked top-20 titles, specializations and skills of the prepared postings."""
    return demand_table(prepared_postings(spark, root), k)


def taxonomy_dimension(spark: SparkSession, root: str, limit_to_used: bool = True) -> DataFrame:
    """Specialization dimension with an integer key, limited to the codes the skill facts use."""
    used = skill_facts(spark, root).select("specializations_id") if limit_to_used else None
    return R.taxonomy_dimension(read_table(spark, root, "taxonomy"), used)


def specialization_code_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of every specialization id of the taxonomy and of the decoded postings."""
    tax = read_table(spark, root, "taxonomy").filter(F.col("kind") == "specialization")
    ids = tax.select(F.col("id").alias("spec_id")).unionByName(
        tax.select(F.explode("children.id").alias("spec_id")))
    m = P.decode_nested(master_postings(spark, root).select("specializations"), ["specializations"])
    ids = ids.unionByName(m.select(F.explode("specializations.id").alias("spec_id")))
    ids = ids.filter(F.col("spec_id").isNotNull()).distinct()
    return ids.select("spec_id", encode_code("spec_id").alias("code"), category_number("spec_id").alias("category_id"))


# SQL statements of the results above, over the input tables as views (DuckDB dialect).

_WHOLE_ID = ("CASE WHEN TRY_CAST(trim(id) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(id) AS DECIMAL(38,10))) "
             "THEN CAST(TRY_CAST(trim(id) AS DECIMAL(38,10)) AS BIGINT) END")

POSTING_CONSOLIDATION_SQL = f"""
SELECT * EXCLUDE (r) FROM (
  SELECT {_WHOLE_ID} AS id, name, salary, employment, schedule, experience, key_skills, specializations,
         professional_roles, languages, description, area, employer, address, created_at, published_at, snippet,
         coalesce(url, '') AS url, coalesce(counters, 0) AS counters, shard, fetched_at,
         row_number() OVER (PARTITION BY {_WHOLE_ID}
                            ORDER BY key_skills IS NOT NULL DESC, key_skills DESC NULLS LAST,
                                     specializations DESC NULLS LAST, fetched_at DESC NULLS LAST,
                                     shard DESC NULLS LAST) AS r
  FROM postings_raw
  WHERE shard_bytes > 200 AND {_WHOLE_ID} IS NOT NULL AND name IS NOT NULL AND length(name) > 0)
WHERE r = 1
"""

INCOMPLETE_POSTINGS_SQL = f"""
SELECT id, 7 AS missing FROM ({POSTING_CONSOLIDATION_SQL})
WHERE employment IS NULL AND experience IS NULL AND key_skills IS NULL AND specializations IS NULL
  AND professional_roles IS NULL AND languages IS NULL AND description IS NULL
"""

POSTING_ID_REPAIR_SQL = f"""
SELECT shard, id AS raw_id, url,
       coalesce({_WHOLE_ID},
                TRY_CAST(NULLIF(regexp_extract(split_part(url, '?', 1), '/([0-9]+)$', 1), '') AS BIGINT))
         AS repaired_id
FROM postings_raw
"""

POSTING_TITLE_SPLIT_SQL = f"""
SELECT id, trim(split_part(t, '(', 1)) AS name_part1,
       CASE WHEN strpos(t, '(') > 0 THEN regexp_replace(split_part(t, '(', 2), '^\\)+|\\)+$', '', 'g') END
         AS name_part2
FROM (SELECT id, replace(replace(lower(name), '1c', '1с'), 'тестировщик (асессор)', 'асессор-тестировщик') AS t
      FROM ({POSTING_CONSOLIDATION_SQL}))
"""


# ------------------------------------------------------------------ further chart tables


def _top(prepared: DataFrame, col: str, k: int) -> DataFrame:
    counts = A.value_counts(prepared, col, "_n")
    return A.top_values(counts, col, "_n", k).select(col)


def salary_box_by_title(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Box-plot numbers of the lower salary bound for each of the ``k`` most frequent titles."""
    p = prepared_postings(spark, root).filter(F.col("salary_min").isNotNull())
    p = p.join(F.broadcast(_top(prepared_postings(spark, root), "name_part1", k)), "name_part1", "left_semi")
    return A.box_stats(p.withColumnRenamed("name_part1", "title"), "salary_min", "title")


def salary_box_by_region(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Box-plot numbers of the lower salary bound for each of the ``k`` areas with most postings."""
    p = prepared_postings(spark, root).filter(F.col("salary_min").isNotNull())
    p = p.join(F.broadcast(_top(prepared_postings(spark, root), "area_name", k)), "area_name", "left_semi")
    return A.box_stats(p, "salary_min", "area_name")


def salary_box_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the lower salary bound by publication weekday (Monday is 0)."""
    p = prepared_postings(spark, root).filter(F.col("salary_min").isNotNull())
    return A.box_stats(p.withColumn("weekday", F.weekday("published_at")), "salary_min", "weekday")


def title_shares_by_region(spark: SparkSession, root: str, top_regions: int = 10, top_titles: int = 10) -> DataFrame:
    """Share of each top title among the postings of each top area (only top titles counted)."""
    p = prepared_postings(spark, root)
    regions = _top(p, "area_name", top_regions)
    titles = _top(p, "name_part1", top_titles)
    rows = p.join(F.broadcast(regions), "area_name", "left_semi").join(F.broadcast(titles), "name_part1", "left_semi")
    return A.group_shares(rows.withColumnRenamed("name_part1", "title"), "area_name", "title")

POSTING_SALARY_GROSS_SQL = f"""
WITH s AS (
  SELECT id, CASE WHEN regexp_matches(trim(salary), '^\\{{.*\\}}$') THEN salary END AS sal
  FROM ({POSTING_CONSOLIDATION_SQL})),
p AS (
  SELECT id, TRY_CAST(regexp_extract(sal, '[''"]from[''"]: (-?[0-9]+)', 1) AS DOUBLE) AS lo,
         TRY_CAST(regexp_extract(sal, '[''"]to[''"]: (-?[0-9]+)', 1) AS DOUBLE) AS hi,
         regexp_extract(sal, '[''"]gross[''"]: (True|False|None)', 1) = 'True' AS gross
  FROM s)
SELECT id, CASE WHEN gross THEN lo ELSE round_even(lo * 1.13::DOUBLE, 0) END AS salary_min,
       CASE WHEN gross THEN hi ELSE round_even(hi * 1.13::DOUBLE, 0) END AS salary_max
FROM p
"""

SPECIALIZATION_CODE_ENCODING_SQL = f"""
WITH ids AS (
  SELECT id AS spec_id FROM taxonomy WHERE kind = 'specialization'
  UNION SELECT c.id FROM (SELECT unnest(children) AS c FROM taxonomy WHERE kind = 'specialization')
  UNION SELECT unnest(regexp_extract_all(specializations, '[''"]id[''"]: [''"]([^''"]*)[''"]', 1))
        FROM ({POSTING_CONSOLIDATION_SQL}))
SELECT spec_id,
       CASE WHEN regexp_matches(spec_id, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(
         split_part(spec_id, '.', 1) ||
         CASE WHEN strpos(spec_id, '.') = 0 THEN '000'
              WHEN length(split_part(spec_id, '.', 2)) >= 3 THEN split_part(spec_id, '.', 2)
              ELSE lpad(split_part(spec_id, '.', 2), 3, '0') END AS BIGINT) END AS code,
       CASE WHEN regexp_matches(spec_id, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(split_part(spec_id, '.', 1) AS BIGINT)
            END AS category_id
FROM ids WHERE spec_id IS NOT NULL
"""

_BLANK_RE = "^[\\s\\p{Z}]*(\\[\\][\\s\\p{Z}]*)?$"
_STAMP_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

_PREPARED_SALARY_SQL = f"""
WITH m AS ({POSTING_CONSOLIDATION_SQL}),
b AS (
  SELECT id,
         CASE WHEN regexp_matches(salary, '{_BLANK_RE}') THEN NULL ELSE salary END AS salary,
         CASE WHEN regexp_matches(published_at, '{_BLANK_RE}') THEN NULL ELSE published_at END AS pub,
         CASE WHEN regexp_matches(created_at, '{_BLANK_RE}') THEN NULL ELSE created_at END AS cre
  FROM m),
t AS (
  SELECT id, salary,
         TRY_CAST(replace(regexp_extract(coalesce(pub, cre), '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP) AS p_ts,
         TRY_CAST(replace(regexp_extract(cre, '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP) AS c_ts
  FROM b),
s AS (
  SELECT id, CASE WHEN regexp_matches(trim(salary), '^\\{{.*\\}}$') THEN salary END AS sal
  FROM t WHERE p_ts IS NOT NULL AND c_ts IS NOT NULL),
p AS (
  SELECT id, TRY_CAST(regexp_extract(sal, '[''"]from[''"]: (-?[0-9]+)', 1) AS DOUBLE) AS lo,
         TRY_CAST(regexp_extract(sal, '[''"]to[''"]: (-?[0-9]+)', 1) AS DOUBLE) AS hi,
         regexp_extract(sal, '[''"]gross[''"]: (True|False|None)', 1) = 'True' AS gross
  FROM s)
SELECT id, CASE WHEN gross THEN lo ELSE round_even(lo * 1.13::DOUBLE, 0) END AS salary_min,
       CASE WHEN gross THEN hi ELSE round_even(hi * 1.13::DOUBLE, 0) END AS salary_max
FROM p
"""

SALARY_BOUNDS_LONG_SQL = f"""
SELECT id, 'salary_min' AS bound, salary_min AS value FROM ({_PREPARED_SALARY_SQL})
UNION ALL
SELECT id, 'salary_max', salary_max FROM ({_PREPARED_SALARY_SQL})
"""

SALARY_DESCRIBE_SQL = f"""
WITH l AS ({SALARY_BOUNDS_LONG_SQL})
SELECT bound AS "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY bound
"""

SALARY_OUTLIERS_NULLED_SQL = f"""
WITH p AS ({_PREPARED_SALARY_SQL}),
q AS (SELECT quantile_cont(salary_min, 0.005) AS a0, quantile_cont(salary_min, 0.995) AS a1,
             quantile_cont(salary_max, 0.005) AS b0, quantile_cont(salary_max, 0.995) AS b1 FROM p)
SELECT id, CASE WHEN salary_min < a0 OR salary_min > a1 THEN NULL ELSE salary_min END AS salary_min,
       CASE WHEN salary_max < b0 OR salary_max > b1 THEN NULL ELSE salary_max END AS salary_max
FROM p, q
"""

SALARY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT salary_min AS x FROM ({_PREPARED_SALARY_SQL}) WHERE salary_min IS NOT NULL),
r AS (SELECT min(x) AS m, max(x) AS big, (max(x) - min(x)) / 100.0 AS w FROM v),
c AS (SELECT CASE WHEN r.w = 0 THEN 0 ELSE least(CAST(floor((v.x - r.m) / r.w) AS INTEGER), 99) END AS bin,
             count(*) AS n
      FROM v, r GROUP BY 1)
SELECT b.bin, r.m + b.bin * r.w AS lower, r.m + (b.bin + 1) * r.w AS upper, coalesce(c.n, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(100)) b CROSS JOIN r LEFT JOIN c USING (bin)
"""

_TRIM_RE = "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$"

_PREPARED_CORE_SQL = f"""
WITH m AS ({POSTING_CONSOLIDATION_SQL}),
b AS (
  SELECT id,
         CASE WHEN regexp_matches(name, '{_BLANK_RE}') THEN NULL ELSE name END AS name,
         CASE WHEN regexp_matches(published_at, '{_BLANK_RE}') THEN NULL ELSE published_at END AS pub,
         CASE WHEN regexp_matches(created_at, '{_BLANK_RE}') THEN NULL ELSE created_at END AS cre
  FROM m),
t AS (
  SELECT id, name,
         TRY_CAST(replace(regexp_extract(coalesce(pub, cre), '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP) AS published_at,
         TRY_CAST(replace(regexp_extract(cre, '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP) AS created_at,
         replace(replace(lower(name), '1c', '1с'), 'тестировщик (асессор)', 'асессор-тестировщик') AS norm
  FROM b)
SELECT id, name, published_at, created_at,
       regexp_replace(split_part(norm, '(', 1), '{_TRIM_RE}', '', 'g') AS name_part1
FROM t WHERE published_at IS NOT NULL AND created_at IS NOT NULL
"""

TITLE_VALUE_COUNTS_SQL = f"""
SELECT name_part1 AS title, count(*) AS postings FROM ({_PREPARED_CORE_SQL})
WHERE name_part1 IS NOT NULL GROUP BY name_part1
"""

TOP_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY postings DESC, title) AS INTEGER) AS rank, title, postings
FROM ({TITLE_VALUE_COUNTS_SQL}) QUALIFY rank <= 10
"""

TOP_TITLE_POSTINGS_SQL = f"""
SELECT c.id, c.name_part1, s.salary_min, s.salary_max
FROM ({_PREPARED_CORE_SQL}) c JOIN ({_PREPARED_SALARY_SQL}) s USING (id)
WHERE c.name_part1 IN (SELECT title FROM ({TOP_TITLES_SQL}))
"""

WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT CAST(published_at AS DATE) AS day, count(*) AS n FROM ({_PREPARED_CORE_SQL})
           WHERE name IS NOT NULL GROUP BY 1)
SELECT CAST(isodow(day) - 1 AS INTEGER) AS weekday, count(*) AS days, avg(n) AS mean, stddev_samp(n) AS std
FROM d GROUP BY 1
"""

POSTING_DATE_SPAN_SQL = f"""
SELECT 'published_at' AS "column", CAST(min(published_at) AS DATE) AS first_date,
       CAST(max(published_at) AS DATE) AS last_date FROM ({_PREPARED_CORE_SQL})
UNION ALL
SELECT 'created_at', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE) FROM ({_PREPARED_CORE_SQL})
"""

POSTING_TIMES_SQL = f"""
SELECT id, published_at, created_at FROM (
  SELECT id,
         TRY_CAST(replace(regexp_extract(coalesce(published_at, created_at), '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP)
           AS published_at,
         TRY_CAST(replace(regexp_extract(created_at, '{_STAMP_RE}'), 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ({POSTING_CONSOLIDATION_SQL}))
WHERE published_at IS NOT NULL AND created_at IS NOT NULL
"""

_EXPERIENCE_SQL = f"""
SELECT id, coalesce(NULLIF(regexp_extract(
         CASE WHEN regexp_matches(trim(experience), '^\\{{.*\\}}$') THEN experience END,
         '[''"]name[''"]: [''"]([^''"]*)[''"]', 1), ''), 'Нет опыта') AS experience_name
FROM ({POSTING_CONSOLIDATION_SQL})
"""

EXPERIENCE_SHARES_BY_TITLE_SQL = f"""
WITH c AS (SELECT c.name_part1 AS title, e.experience_name FROM ({_PREPARED_CORE_SQL}) c
           JOIN ({_EXPERIENCE_SQL}) e USING (id) WHERE c.name_part1 IS NOT NULL),
g AS (SELECT title, experience_name, count(*) AS postings FROM c GROUP BY ALL)
SELECT title, experience_name, postings, postings * 100.0 / sum(postings) OVER (PARTITION BY title) AS share_pct
FROM g
"""

SALARY_BOX_BY_EXPERIENCE_SQL = f"""
WITH v AS (SELECT e.experience_name, s.salary_min AS x FROM ({_PREPARED_SALARY_SQL}) s
           JOIN ({_EXPERIENCE_SQL}) e USING (id) WHERE s.salary_min IS NOT NULL),
q AS (SELECT experience_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.experience_name, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS lower_whisker, max(v.x) FILTER (WHERE v.x <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS outliers
FROM f JOIN v USING (experience_name) GROUP BY f.experience_name, f.n, f.q1, f.median, f.q3
"""

_PREPARED_SPECS_SQL = f"""
WITH m AS ({POSTING_CONSOLIDATION_SQL}),
s AS (
  SELECT id, CASE WHEN regexp_matches(specializations, '{_BLANK_RE}') THEN NULL ELSE specializations END AS spec
  FROM m),
i AS (
  SELECT id, CASE WHEN regexp_matches(trim(spec), '^\\[.*\\]$')
                  THEN list_sort(regexp_extract_all(spec, '[''"]id[''"]: [''"]([^''"]*)[''"]', 1)) END AS ids
  FROM s)
SELECT c.id, CASE WHEN len(i.ids) = 0 THEN NULL ELSE i.ids END AS specializations_id
FROM ({_PREPARED_CORE_SQL}) c JOIN i USING (id)
"""

_IT_MEMBERS_SQL = """
SELECT c.id AS member FROM (SELECT unnest(children) AS c FROM taxonomy WHERE kind = 'specialization' AND id = '1')
UNION SELECT unnest(['1', '12.92', '14.91', '15.93', '8.356', '9.94'])
"""

IT_POSTING_CLASSIFICATION_SQL = f"""
WITH p AS ({_PREPARED_SPECS_SQL}), mem AS (SELECT list(member) AS ms FROM ({_IT_MEMBERS_SQL}))
SELECT id, CASE WHEN specializations_id IS NULL THEN false
                ELSE len(list_filter(specializations_id, lambda x: list_contains(ms, x))) >= len(specializations_id) / 3.0
                  OR len(list_filter(specializations_id, lambda x: list_contains(ms, x))) > 1 END AS is_it
FROM p, mem
"""

IT_TAG_RECODING_SQL = f"""
WITH p AS ({_PREPARED_SPECS_SQL}), c AS ({IT_POSTING_CLASSIFICATION_SQL}),
r AS (SELECT MAP {{'3.328': '1.327', '5.27': '1.25', '8.356': '1.110', '9.94': '1.89', '12.92': '1.89',
                 '15.389': '1.225', '15.93': '1.89', '20.233': '1.274', '25.381': '1.82'}} AS m)
SELECT p.id, CASE WHEN c.is_it THEN list_sort(list_distinct(list_transform(p.specializations_id,
                    lambda x: coalesce(r.m[x], x))))
                  ELSE p.specializations_id END AS specializations_id
FROM p JOIN c USING (id), r
"""

EXCLUDED_ROLE_FILTER_SQL = f"""
WITH m AS ({POSTING_CONSOLIDATION_SQL}),
r AS (
  SELECT id, TRY_CAST(TRY_CAST(trim(regexp_extract(
           CASE WHEN regexp_matches(trim(professional_roles), '^\\[.*\\]$') THEN professional_roles END,
           '^\\[\\{{[''"]id[''"]: [''"]([^''"]*)[''"]', 1)) AS DECIMAL(38,10)) AS BIGINT) AS professional_roles_id
  FROM m)
SELECT c.id, r.professional_roles_id FROM ({_PREPARED_CORE_SQL}) c JOIN r USING (id)
WHERE r.professional_roles_id IS NULL
   OR r.professional_roles_id NOT IN (128, 86, 55, 41, 115, 141, 103, 4, 85, 97, 5, 17, 21)
"""
