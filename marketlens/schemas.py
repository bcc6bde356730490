"""Declared schemas of the input tables and of the decoded nested posting fields.

Inference is unsafe for this data (``1.110`` and ``1.11`` both infer as the
double 1.11), so every reader passes one of these.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(n, t) for n, t in fields])


REF = _struct(("id", StringType()), ("name", StringType()))
NAME_ONLY = _struct(("name", StringType()))

NESTED = {
    "salary": _struct(("from", LongType()), ("to", LongType()), ("currency", StringType()), ("gross", BooleanType())),
    "employment": REF,
    "schedule": REF,
    "experience": REF,
    "key_skills": ArrayType(NAME_ONLY),
    "specializations": ArrayType(REF),
    "professional_roles": ArrayType(REF),
    "languages": ArrayType(REF),
    "area": REF,
    "employer": REF,
    "snippet": _struct(("requirement", StringType()), ("responsibility", StringType())),
}

_POSTING_TEXT = [
    "id", "name", "salary", "employment", "schedule", "experience", "key_skills", "specializations",
    "professional_roles", "languages", "description", "area", "employer", "address", "created_at",
    "published_at", "snippet", "url",
]

TABLES = {
    "areas": _struct(
        ("id", StringType()), ("name", StringType()), ("areas", ArrayType(REF)), ("parent_id", StringType())
    ),
    "taxonomy": _struct(
        ("kind", StringType()), ("id", StringType()), ("name", StringType()), ("children", ArrayType(REF))
    ),
    "search_patterns": _struct(
        ("name1", StringType()), ("name2", StringType()), ("name3", StringType()), ("is_it", StringType())
    ),
    "lemma_lexicon": _struct(("token", StringType()), ("lemma", StringType())),
    "employer_pages": _struct(
        ("path", StringType()),
        ("file_size", LongType()),
        ("found", LongType()),
        ("pages", IntegerType()),
        ("items", ArrayType(_struct(("id", StringType()), ("name", StringType()), ("open_vacancies", LongType())))),
    ),
    "employer_lists": _struct(
        ("source", StringType()),
        ("area_id", LongType()),
        ("employer_id", LongType()),
        ("employer_name", StringType()),
        ("open_vacancies", LongType()),
    ),
    "postings_raw": StructType(
        [
            StructField("shard", StringType()),
            StructField("shard_bytes", LongType()),
            StructField("fetched_at", TimestampNTZType()),
        ]
        + [StructField(n, StringType()) for n in _POSTING_TEXT]
        + [StructField("counters", LongType())]
    ),
    "posting_responses": _struct(
        ("posting_id", LongType()), ("fetched_at", TimestampNTZType()), ("status", IntegerType()), ("body", StringType())
    ),
    "count_snapshots": _struct(
        ("file_name", StringType()),
        ("taken_at", TimestampNTZType()),
        ("kind", StringType()),
        ("search", StringType()),
        ("area_id", LongType()),
        ("term", StringType()),
        ("label", StringType()),
        ("counts", LongType()),
    ),
    "web_pages": _struct(
        ("url", StringType()), ("site", StringType()), ("fetched_at", TimestampNTZType()), ("html", StringType())
    ),
    "asset_headers": _struct(
        ("url", StringType()),
        ("content_type", StringType()),
        ("content_disposition", StringType()),
        ("content_length", LongType()),
    ),
    "fetch_log": _struct(
        ("log", StringType()), ("item", StringType()), ("count", LongType()), ("logged_at", TimestampNTZType())
    ),
}
