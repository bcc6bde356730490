"""Posting operators: consolidate shard rows, clean and decode them, and tag postings.

The master posting table has one row per posting id.  Shard rows arrive as
stubs (search-page records without the seven detail fields) and as complete
detail records; consolidation keeps the enriched record.  Preparation turns
the master into the clean table that all posting analytics read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens import presets, schemas
from marketlens.functions.columns import blank_to_null, strip_ws, url_path_digits, whole_number
from marketlens.functions.pyliteral import decode_literal

POSTING_FIELDS = (
    "name", "salary", "employment", "schedule", "experience", "key_skills", "specializations",
    "professional_roles", "languages", "description", "area", "employer", "address", "created_at",
    "published_at", "snippet", "url", "counters",
)


def valid_shards(raw: DataFrame, min_bytes: int = presets.MIN_SHARD_BYTES) -> DataFrame:
    """Rows of shards larger than ``min_bytes``; smaller shards hold a single empty row."""
    return raw.filter(F.col("shard_bytes") > min_bytes)


def with_posting_id(df: DataFrame, raw_id: str = "id") -> DataFrame:
    """Replace the raw id text by a whole-number id; rows without a valid id or a title are dropped."""
    return (
        df.withColumn(raw_id, whole_number(raw_id))
        .filter(F.col(raw_id).isNotNull() & F.col("name").isNotNull() & (F.length("name") > 0))
    )


def repair_ids(df: DataFrame, raw_id: str = "id", url: str = "url") -> Column:
    """Whole-number id, else the digits of the posting URL's last path segment."""
    return F.coalesce(whole_number(raw_id), url_path_digits(url))


def consolidate_postings(rows: DataFrame, prefer: str = "enriched") -> DataFrame:
    """One row per posting id from rows of many shards.

    The kept row has non-null ``key_skills`` if any row has (``prefer='stub'``
    flips this), then the greatest ``key_skills`` text, the greatest
    ``specializations`` text, the latest ``fetched_at`` and the greatest shard
    name.  The ordering is total, so the result does not depend on file or
    partition order.  A missing url becomes '' and missing counters 0.

    ``rows`` must already carry whole-number ids (:func:`with_posting_id`).
    The window is partitioned by id; Spark inserts a partial group limit
    before the shuffle, so duplicate rows are dropped map-side.
    """
    has_skills = F.col("key_skills").isNotNull()
    first = has_skills.desc() if prefer == "enriched" else has_skills.asc()
    order = [
        first,
        F.col("key_skills").desc_nulls_last(),
        F.col("specializations").desc_nulls_last(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("shard").desc_nulls_last(),
    ]
    w = Window.partitionBy("id").orderBy(*order)
    kept = rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
    return kept.select(
        "id",
        *[c for c in POSTING_FIELDS if c not in ("url", "counters")],
        F.coalesce(F.col("url"), F.lit("")).alias("url"),
        F.coalesce(F.col("counters"), F.lit(0).cast("bigint")).alias("counters"),
        "shard",
        "fetched_at",
    )


def blank_cells_to_null(df: DataFrame) -> DataFrame:
    """In every string column, empty, blank and ``[]`` cells become NULL; all else is untouched."""
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def decode_nested(df: DataFrame, columns: Iterable[str] = presets.NESTED_COLUMNS) -> DataFrame:
    """Decode Python-literal text columns into their declared structs and arrays, once per row."""
    cols = set(columns)
    return df.select(
        *[
            decode_literal(F.col(c), schemas.NESTED[c]).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def split_title(
    df: DataFrame, col: str = "name", replacements=presets.TITLE_REPLACEMENTS, prefix: str = "name"
) -> DataFrame:
    """Lower-case the title, apply literal replacements and split it at ``(``.

    ``<prefix>_part1`` is the first piece trimmed; ``<prefix>_part2`` the
    second piece with ``)`` stripped from both ends, or NULL without ``(``.
    """
    t = F.lower(F.col(col))
    for old, new in replacements:
        t = F.replace(t, F.lit(old), F.lit(new))
    parts = F.split(t, r"\(")
    second = F.get(parts, 1)
    return df.withColumn(f"{prefix}_part1", strip_ws(F.get(parts, 0))).withColumn(
        f"{prefix}_part2", F.regexp_replace(second, r"\A\)+|\)+\z", "")
    )


def gross_salary(df: DataFrame, col: str = "salary", factor: float = presets.GROSS_FACTOR) -> DataFrame:
    """``salary_min``/``salary_max`` as gross amounts.

    Net amounts (``gross`` false, null or absent) are multiplied by the
    double ``factor`` and rounded half to even; a missing bound stays NULL.
    Currency is ignored.
    """
    s = F.col(col)
    gross = F.coalesce(s.getField("gross"), F.lit(False))

    def bound(field: str) -> Column:
        v = s.getField(field).cast("double")
        return F.when(gross, v).otherwise(F.bround(v * F.lit(float(factor)), 0))

    return df.withColumn("salary_min", bound("from")).withColumn("salary_max", bound("to"))


_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def wall_clock(c: Column) -> Column:
    """First ``yyyy-MM-ddTHH:mm:ss`` in the text as a zone-less timestamp; the offset is dropped."""
    return F.replace(F.regexp_substr(c, F.lit(_STAMP)), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")


def parse_posting_times(df: DataFrame) -> DataFrame:
    """Parse ``published_at`` (falling back to ``created_at``) and ``created_at``; drop rows without both."""
    return (
        df.withColumn("published_at", wall_clock(F.coalesce(F.col("published_at"), F.col("created_at"))))
        .withColumn("created_at", wall_clock(F.col("created_at")))
        .filter(F.col("published_at").isNotNull() & F.col("created_at").isNotNull())
    )


def _sorted_names(arr: Column, field: str) -> Column:
    names = F.array_sort(F.filter(F.transform(arr, lambda x: x.getField(field)), lambda x: x.isNotNull()))
    return F.when(F.size(names) > 0, names)


def project_names(df: DataFrame) -> DataFrame:
    """Reduce decoded nested fields to names or ids; tag lists sorted, NULL when empty."""
    def lower_all(a: Column) -> Column:
        return F.transform(a, lambda x: F.lower(x))

    return (
        df.withColumn("employer_name", F.col("employer").getField("name"))
        .withColumn("area_name", F.col("area").getField("name"))
        .withColumn("experience_name", F.col("experience").getField("name"))
        .withColumn("key_skills_name", lower_all(_sorted_names(F.col("key_skills"), "name")))
        .withColumn("specializations_name", lower_all(_sorted_names(F.col("specializations"), "name")))
        .withColumn("specializations_id", _sorted_names(F.col("specializations"), "id"))
        .withColumn("languages_name", _sorted_names(F.col("languages"), "name"))
    )


PREPARED_COLUMNS = (
    "id", "name", "name_part1", "name_part2", "salary_min", "salary_max", "published_at", "created_at",
    "employer_name", "area_name", "experience_name", "key_skills_name", "specializations_name",
    "specializations_id", "professional_roles_id", "languages_name",
)


def prepare_postings(master: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The clean posting table: blanks to NULL, nested fields decoded, titles, salaries, times and names.

    One narrow projection per posting; only rows without parseable times are dropped.
    """
    needed = ("salary", "experience", "key_skills", "specializations", "professional_roles", "languages", "area",
              "employer")
    decoded = decode_nested(blank_cells_to_null(master), needed)
    out = (
        decoded.transform(split_title)
        .transform(gross_salary)
        .transform(parse_posting_times)
        .transform(project_names)
        .withColumn("professional_roles_id", whole_number(F.get(F.col("professional_roles"), 0).getField("id")))
        .withColumn("employer_id", whole_number(F.col("employer").getField("id")))
        .withColumn("area_id", F.col("area").getField("id"))
        .withColumn("currency", F.col("salary").getField("currency"))
    )
    return out.select(*PREPARED_COLUMNS, *keep)


def detail_nulls(detail_cols: Iterable[str] = presets.DETAIL_COLUMNS) -> Column:
    """Number of the detail fields that are NULL."""
    return sum((F.col(c).isNull().cast("int") for c in detail_cols), F.lit(0))


def incomplete_rows(df: DataFrame, how: str = "all", detail_cols=presets.DETAIL_COLUMNS) -> DataFrame:
    """Rows with all (``how='all'``) or any (``how='any'``) detail field NULL, with the count missing."""
    n = len(tuple(detail_cols))
    missing = detail_nulls(detail_cols)
    cond = missing == n if how == "all" else missing > 0
    return df.withColumn("missing", missing.cast("int")).filter(cond)


def is_stub(detail_cols=presets.DETAIL_COLUMNS) -> Column:
    """True when all detail fields are NULL."""
    return detail_nulls(detail_cols) == len(tuple(detail_cols))


def it_members(taxonomy: DataFrame, category: str = presets.IT_SPECIALIZATION_CATEGORY,
               extra: Iterable[str] = presets.IT_EXTRA_SPECIALIZATIONS) -> DataFrame:
    """The IT member ids: the category, its children in the specialization tree and extra ids."""
    spec = taxonomy.filter((F.col("kind") == "specialization") & (F.col("id") == category))
    children = spec.select(F.explode("children").alias("c")).select(F.col("c.id").alias("member"))
    fixed = taxonomy.sparkSession.createDataFrame([(category,), *[(e,) for e in extra]], "member string")
    return children.unionByName(fixed).distinct()


def classify_by_tags(df: DataFrame, members: DataFrame, tags: str = "specializations_id",
                     out: str = "is_it") -> DataFrame:
    """True when ``k >= n/3`` or ``k > 1`` of the ``n`` tags are members (duplicates count).

    NULL tags give false and an empty list true.  The member set is read once,
    by a scalar subquery, and tested inside each row.
    """
    n = F.size(tags)
    found = members.agg(F.collect_set("member").alias("members"))
    k = F.size(F.filter(tags, lambda x: F.array_contains("_members", x)))
    flag = F.when(F.col(tags).isNull(), F.lit(False)).otherwise((k >= n / 3.0) | (k > 1))
    return df.withColumn("_members", found.scalar()).withColumn(out, flag).drop("_members")


def recode_tags(df: DataFrame, tags: str = "specializations_id", where: str = "is_it",
                mapping: Mapping[str, str] = presets.IT_RECODE_MAP) -> DataFrame:
    """On rows where ``where`` is true, map tags through ``mapping``, drop repeats and sort as text."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    recoded = F.array_sort(F.array_distinct(F.transform(F.col(tags), lambda x: F.coalesce(F.try_element_at(m, x), x))))
    return df.withColumn(tags, F.when(F.col(where), recoded).otherwise(F.col(tags)))


def exclude_values(df: DataFrame, col: str, blocked: DataFrame, blocked_col: str = "value") -> DataFrame:
    """Drop rows whose ``col`` is blocked; NULL values stay (an anti join, unlike ``NOT IN``)."""
    values = blocked.select(F.col(blocked_col).alias("_blocked"))
    return df.join(values, F.col(col) == F.col("_blocked"), "left_anti")


def blocked_roles(spark, table: DataFrame | None = None) -> DataFrame:
    """The role block list: rows of ``table`` flagged ``not_it = 1``, else the built-in list."""
    if table is not None:
        return table.filter(F.col("not_it") == 1).select(F.col("id").cast("bigint").alias("value"))
    return spark.createDataFrame([(r,) for r in presets.BLOCKED_ROLES], "value bigint")


def prune_columns(df: DataFrame, drop=(), prefixes=("Unnamed",), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop listed columns and columns starting with a prefix (absent names are ignored), then rename."""
    gone = set(drop) | {c for c in df.columns if any(c.startswith(p) for p in prefixes)}
    out = df.drop(*[c for c in df.columns if c in gone])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULLs of the named columns replaced by their defaults (absent columns are ignored)."""
    return df.fillna({k: v for k, v in defaults.items() if k in df.columns})


EMPLOYER_DEFAULTS = {"open_vacancies": 0, "employer_name": "", "experience_name": presets.DEFAULT_EXPERIENCE}
