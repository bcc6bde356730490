"""Crawl bookkeeping jobs: audit shards, triage saved responses, backfill stubs, merge masters.

Progress is kept in append-only ledgers below the working folder; every job
is idempotent, so re-running it with the same inputs changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens import presets, schemas
from marketlens.functions.columns import collapse_ws, whole_number
from marketlens.operators import keys as K
from marketlens.operators import postings as P
from marketlens.plans.postings import master_postings, prepared_postings, shard_rows
from marketlens.sources.store import (
    append_ledger,
    materialize,
    read_version,
    stage_dir,
    version_stage,
    work_dir,
    write_version,
)
from marketlens.sources.tables import read_table

DETAIL = list(presets.DETAIL_COLUMNS)


def triage(responses: DataFrame) -> DataFrame:
    """Label each saved response: ``ok``, ``not_found``, ``blocked`` or ``invalid``.

    Only the body decides: a JSON object without (or with a null) ``errors``
    is usable; ``errors`` with a ``description`` means the posting is gone;
    ``errors`` alone means the fetch was blocked.
    """
    body = F.col("body")
    # The JSON functions forgive single quotes and text after the object; the parser does not.
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    strict = F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1)
    is_object = F.json_object_keys(body).isNotNull() & strict
    has_errors = F.get_json_object(body, "$.errors").isNotNull()
    has_desc = F.get_json_object(body, "$.description").isNotNull()
    label = (
        F.when(~is_object | is_object.isNull(), F.lit("invalid"))
        .when(~has_errors, F.lit("ok"))
        .when(has_desc, F.lit("not_found"))
        .otherwise(F.lit("blocked"))
    )
    return responses.withColumn("label", label)


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    """Each saved detail response labelled usable, gone or blocked."""
    return triage(read_table(spark, root, "posting_responses")).select("posting_id", "fetched_at", "label")


def shard_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each posting shard flagged as undersized, doubtful or incomplete."""
    raw = read_table(spark, root, "postings_raw")

    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    any_detail_null = F.lit(False)
    for c in DETAIL:
        any_detail_null = any_detail_null | F.col(c).isNull()
    return raw.groupBy("shard").agg(
        F.max("shard_bytes").alias("shard_bytes"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(blank("id") | blank("name")).alias("doubtful"),
        F.bool_or(any_detail_null).alias("incomplete"),
    ).select("shard", "shard_bytes", "rows", (F.col("shard_bytes") <= presets.MIN_SHARD_BYTES).alias("undersized"),
             "doubtful", "incomplete")


def ledger_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of one of this job's own ledgers."""
    return work_dir(spark, root, f"ledgers/{name}")


def backfill_candidates(spark: SparkSession, root: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """Master stubs that are neither backfilled nor known to be gone: the detail-fetch work list."""
    stubs = master_postings(spark, root).filter(P.is_stub()).select("id", "url")
    done = K.ledger_keys(read_table(spark, root, "fetch_log"), ["postings_backfilled", "postings_gone"])
    return K.sample_keys(K.pending_keys(stubs, "id", done), "id", n, seed)


_DETAIL_JSON = StructType(
    [StructField(c, schemas.NESTED[c]) for c in DETAIL if c != "description"]
    + [StructField("description", StringType())]
)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each posting's latest saved response (ties to the greatest body), labelled."""
    latest = K.keep_latest(responses, ["posting_id"], [F.col("fetched_at").desc(), F.col("body").desc()])
    return triage(latest)


def _names(arr, field: str):
    return F.transform(arr, lambda x: x.getField(field))


def stub_responses(spark: SparkSession, root: str) -> DataFrame:
    """(id, label, body) of each master stub whose latest response is usable or says that the posting is gone (stored stage)."""

    def build() -> DataFrame:
        stubs = master_postings(spark, root).filter(P.is_stub()).select("id")
        latest = latest_responses(read_table(spark, root, "posting_responses"))
        settled = latest.filter(F.col("label").isin("ok", "not_found"))
        return settled.select(F.col("posting_id").alias("id"), "label", "body").join(stubs, "id", "left_semi")

    return materialize(spark, stage_dir(spark, root, "stub_responses", ["postings_raw", "posting_responses"]), build)


def backfilled_master(spark: SparkSession, root: str) -> DataFrame:
    """The master with stubs completed from usable responses, without stubs whose posting is gone.

    ``enriched`` marks the completed rows; their detail fields carry the
    parsed record as JSON text.
    """
    master = master_postings(spark, root)
    found = stub_responses(spark, root).select("id", F.col("label").alias("_label"), F.col("body").alias("_body"))
    # Responses are kept for stubs only, so complete postings, with their long texts, need no shuffle.
    m = master.filter(P.is_stub()).join(found, "id", "left").filter(F.col("_label").isNull() | (F.col("_label") == "ok"))
    m = m.withColumn("enriched", F.col("_label").isNotNull()).withColumn("_rec", F.from_json("_body", _DETAIL_JSON))
    for c in DETAIL:
        new = collapse_ws(F.col("_rec.description")) if c == "description" else F.to_json(F.col(f"_rec.{c}"))
        m = m.withColumn(c, F.when(F.col("enriched"), new).otherwise(F.col(c)))
    complete = master.filter(~P.is_stub()).withColumn("enriched", F.lit(False))
    return complete.unionByName(m.drop("_label", "_body", "_rec"))


def posting_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Complete stub postings from saved detail responses and drop stubs whose posting is gone.

    Appends enriched ids to the ``postings_backfilled`` ledger and removed
    ids to ``postings_gone`` (only ids not yet logged), and saves the updated
    master, with a column ``enriched``, as a new version.  Running it again over the same input files
    changes nothing.
    """
    found = stub_responses(spark, root)
    for label, name in (("ok", "postings_backfilled"), ("not_found", "postings_gone")):
        ids = found.filter(F.col("label") == label).select(F.col("id").cast("string").alias("item"))
        append_ledger(ids, ledger_path(spark, root, name), "item")
    kept = version_stage(
        spark, work_dir(spark, root, "master_backfilled"), stage_dir(spark, root, "backfill", ["postings_raw", "posting_responses"]),
        lambda: backfilled_master(spark, root))
    decoded = P.decode_nested(kept, ["employment", "experience", "key_skills", "specializations",
                                     "professional_roles", "languages"])
    return decoded.select(
        "id",
        "enriched",
        F.col("employment.name").alias("employment_name"),
        F.col("experience.name").alias("experience_name"),
        _names(F.col("key_skills"), "name").alias("key_skills_name"),
        _names(F.col("specializations"), "id").alias("specializations_id"),
        _names(F.col("professional_roles"), "id").alias("professional_roles_id"),
        _names(F.col("languages"), "name").alias("languages_name"),
        "description",
    )


def shard_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Employers whose stored posting count differs from the count logged for them."""
    log = read_table(spark, root, "fetch_log").filter((F.col("log") == "employers_done") & F.col("count").isNotNull())
    expected = log.select(whole_number("item").alias("employer_id"), "count").filter(
        F.col("employer_id").isNotNull()).groupBy("employer_id").agg(F.max("count").alias("expected"))
    raw = read_table(spark, root, "postings_raw")
    digits = F.regexp_extract("shard", r"\Aemployer_([0-9]+)_vacancies\.csv\z", 1)
    stored = (
        raw.select(F.when(digits != "", digits).try_cast("decimal(38,0)").cast("bigint").alias("employer_id"),
                   whole_number("id").alias("pid"))
        .filter(F.col("employer_id").isNotNull() & F.col("pid").isNotNull())
        .groupBy("employer_id").agg(F.count_distinct("pid").alias("stored"))
    )
    j = expected.join(stored, "employer_id", "left").withColumn("stored", F.coalesce("stored", F.lit(0).cast("bigint")))
    return j.filter(F.col("stored") != F.col("expected")).select("employer_id", "expected", "stored")


DEFAULT_CUTOFF = dt.datetime(2022, 7, 1)


def _split_by_cutoff(spark: SparkSession, root: str, cutoff: dt.datetime):
    rows = shard_rows(spark, root)
    base = P.consolidate_postings(rows.filter(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")))
    incoming = P.consolidate_postings(rows.filter(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp_ntz")))
    return base, incoming


_MERGE_COLUMNS = ["id", "name", "key_skills", "description", "shard", "fetched_at"]


def posting_append_new(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Base master plus incoming postings whose id it does not hold, saved as a new version."""
    base, incoming = _split_by_cutoff(spark, root, cutoff)
    merged = K.append_new(base, incoming, "id")
    store = work_dir(spark, root, "master_append")
    write_version(merged, store)
    return read_version(spark, store).select(*_MERGE_COLUMNS)


def posting_upsert(spark: SparkSession, root: str, only_incomplete: bool = False,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Incoming postings replace stored ones (only stored stubs with ``only_incomplete``), saved as a version."""
    base, incoming = _split_by_cutoff(spark, root, cutoff)
    merged = K.upsert(base, incoming, "id", P.is_stub() if only_incomplete else None)
    store = work_dir(spark, root, f"master_upsert_{'stubs' if only_incomplete else 'all'}")
    write_version(merged, store)
    return read_version(spark, store).select(*_MERGE_COLUMNS)


def date_buckets(postings: DataFrame, key: str, date: str, facet: str, end, days: int = presets.QUERY_WINDOW_DAYS,
                 cap: int = presets.POSTINGS_PER_QUERY_CAP) -> DataFrame:
    """Cut each key's postings into date buckets of at most ``cap`` rows.

    Windows of ``days`` days run back from ``end``; a window above the cap is
    halved, earlier and later, while it exceeds the cap and spans two days or
    more.  Halving aligned windows nests them, so every candidate bucket is
    (width, index) with index ``(end - date) // width``: one grouped count
    over the seven widths gives all bucket sizes, and a bucket is final when
    it fits and its parent does not.  A single day above the cap is split by
    ``facet``.  Empty buckets never appear.  ``days`` must be a power of two,
    so that halves are whole days.
    """
    if days < 1 or days & (days - 1):
        raise ValueError("days must be a power of two")
    widths = []
    w = days
    while w >= 1:
        widths.append(w)
        if w == 1:
            break
        w //= 2
    end = end if isinstance(end, Column) else F.lit(end)
    daily = postings.groupBy(key, date).agg(F.count(F.lit(1)).alias("_n"))
    back = F.datediff(end, F.col(date))
    levels = daily.select(key, "_n", F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.floor(back / w).cast("bigint").alias("k")) for w in widths
    ])).alias("b")).select(key, "_n", "b.w", "b.k")
    sizes = levels.groupBy(key, "w", "k").agg(F.sum("_n").alias("postings"))
    parents = sizes.select(key, (F.col("w") / 2).cast("int").alias("w"), F.col("k").alias("_pk"),
                           F.col("postings").alias("_parent"))
    with_parent = sizes.withColumn("_pk", F.floor(F.col("k") / 2)).join(parents, [key, "w", "_pk"], "left")
    top = F.col("w") == days
    final = with_parent.filter((F.col("postings") <= cap) & (top | (F.col("_parent") > cap)))
    overflow = with_parent.filter((F.col("w") == 1) & (F.col("postings") > cap) & (top | (F.col("_parent") > cap)))

    def bounds(df: DataFrame) -> DataFrame:
        return df.withColumn("date_from", F.date_sub(end, ((F.col("k") + 1) * F.col("w") - 1).cast("int"))) \
                 .withColumn("date_to", F.date_sub(end, (F.col("k") * F.col("w")).cast("int")))

    plain = bounds(final).select(key, "date_from", "date_to", F.lit(None).cast("string").alias(facet), "postings")
    days_over = bounds(overflow).select(key, F.col("date_from").alias(date))
    split = postings.join(days_over, [key, date], "left_semi").groupBy(key, date, facet).agg(
        F.count(F.lit(1)).alias("postings"))
    split = split.select(key, F.col(date).alias("date_from"), F.col(date).alias("date_to"), facet, "postings")
    return plain.unionByName(split)


def adaptive_date_buckets(spark: SparkSession, root: str, days: int = presets.QUERY_WINDOW_DAYS,
                          cap: int = presets.POSTINGS_PER_QUERY_CAP) -> DataFrame:
    """Each employer's postings cut into date buckets of at most ``cap`` postings."""
    prepared = prepared_postings(spark, root).select("employer_id", F.to_date("published_at").alias("pub_date"),
                                                     "experience_name")
    end = prepared.agg(F.max("pub_date")).scalar()
    rows = prepared.filter(F.col("employer_id").isNotNull())
    out = date_buckets(rows, "employer_id", "pub_date", "experience_name", end, days, cap)
    return out.select("employer_id", "date_from", "date_to", "experience_name", "postings")


# SQL statements of the results above, over the input tables as views (DuckDB dialect).

RESPONSE_TRIAGE_SQL = """
SELECT posting_id, fetched_at,
       CASE WHEN TRY_CAST(body AS JSON) IS NULL OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'invalid'
            WHEN coalesce(json_type(TRY_CAST(body AS JSON), '$.errors'), 'NULL') = 'NULL' THEN 'ok'
            WHEN coalesce(json_type(TRY_CAST(body AS JSON), '$.description'), 'NULL') <> 'NULL' THEN 'not_found'
            ELSE 'blocked' END AS label
FROM posting_responses
"""

SHARD_AUDIT_SQL = """
SELECT shard, max(shard_bytes) AS shard_bytes, count(*) AS rows, max(shard_bytes) <= 200 AS undersized,
       bool_or(id IS NULL OR id = '' OR name IS NULL OR name = '') AS doubtful,
       bool_or(employment IS NULL OR experience IS NULL OR key_skills IS NULL OR specializations IS NULL
               OR professional_roles IS NULL OR languages IS NULL OR description IS NULL) AS incomplete
FROM postings_raw GROUP BY shard
"""

_WHOLE_ID = ("CASE WHEN TRY_CAST(trim(id) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(id) AS DECIMAL(38,10))) "
             "THEN CAST(TRY_CAST(trim(id) AS DECIMAL(38,10)) AS BIGINT) END")
_WHOLE_ITEM = ("CASE WHEN TRY_CAST(trim(item) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(item) AS DECIMAL(38,10))) "
               "THEN CAST(TRY_CAST(trim(item) AS DECIMAL(38,10)) AS BIGINT) END")

SHARD_ROW_RECONCILIATION_SQL = f"""
WITH expected AS (
  SELECT {_WHOLE_ITEM} AS employer_id, max(count) AS expected FROM fetch_log
  WHERE log = 'employers_done' AND count IS NOT NULL AND {_WHOLE_ITEM} IS NOT NULL GROUP BY 1),
stored AS (
  SELECT CAST(regexp_extract(shard, '^employer_([0-9]+)_vacancies\\.csv$', 1) AS BIGINT) AS employer_id,
         count(DISTINCT {_WHOLE_ID}) AS stored
  FROM postings_raw WHERE regexp_matches(shard, '^employer_[0-9]+_vacancies\\.csv$') GROUP BY 1)
SELECT e.employer_id, e.expected, coalesce(s.stored, 0) AS stored
FROM expected e LEFT JOIN stored s USING (employer_id) WHERE coalesce(s.stored, 0) <> e.expected
"""

MASTER_POSTINGS_SQL = f"""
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

BACKFILL_CANDIDATES_SQL = f"""
SELECT id, url FROM ({MASTER_POSTINGS_SQL})
WHERE employment IS NULL AND experience IS NULL AND key_skills IS NULL AND specializations IS NULL
  AND professional_roles IS NULL AND languages IS NULL AND description IS NULL
  AND id NOT IN (SELECT {_WHOLE_ITEM} FROM fetch_log WHERE log IN ('postings_backfilled', 'postings_gone')
                 AND {_WHOLE_ITEM} IS NOT NULL)
"""

_MASTER_OVER = """
SELECT * EXCLUDE (r) FROM (
  SELECT {whole} AS id, name, key_skills, specializations, description, employment, experience, professional_roles,
         languages, shard, fetched_at,
         row_number() OVER (PARTITION BY {whole}
                            ORDER BY key_skills IS NOT NULL DESC, key_skills DESC NULLS LAST,
                                     specializations DESC NULLS LAST, fetched_at DESC NULLS LAST,
                                     shard DESC NULLS LAST) AS r
  FROM postings_raw
  WHERE shard_bytes > 200 AND {whole} IS NOT NULL AND name IS NOT NULL AND length(name) > 0 AND {cond})
WHERE r = 1
"""

_BASE_SQL = _MASTER_OVER.format(whole=_WHOLE_ID, cond="fetched_at < TIMESTAMP '2022-07-01 00:00:00'")
_INCOMING_SQL = _MASTER_OVER.format(whole=_WHOLE_ID, cond="fetched_at >= TIMESTAMP '2022-07-01 00:00:00'")

POSTING_APPEND_NEW_SQL = f"""
SELECT id, name, key_skills, description, shard, fetched_at FROM ({_BASE_SQL})
UNION ALL
SELECT id, name, key_skills, description, shard, fetched_at FROM ({_INCOMING_SQL})
WHERE id NOT IN (SELECT id FROM ({_BASE_SQL}))
"""

POSTING_UPSERT_SQL = f"""
SELECT id, name, key_skills, description, shard, fetched_at FROM ({_INCOMING_SQL})
UNION ALL
SELECT id, name, key_skills, description, shard, fetched_at FROM ({_BASE_SQL})
WHERE id NOT IN (SELECT id FROM ({_INCOMING_SQL}))
"""
