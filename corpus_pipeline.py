"""From raw documents to token files: the stages of corpus preparation, in order.

Each stage takes (spark, docs, root) with the columns of the table
``documents`` and returns a DataFrame, which is written and read again before
the next one.  Rows with the same id share their fate; rows without an id are
never rejected, and the mixing stage draws them by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.decontamination import drop_contaminated
from marketlens.llm.frames import stored, without
from marketlens.llm.mixing import repeat_texts
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.quality import rate_texts
from marketlens.llm.token_files import encode_documents


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, stored(rate_texts(docs).where("not kept").select("doc_id").distinct(), "rejected"))


def near_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return without(docs, stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without items of the table ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of sources: a document that it takes twice has two rows.

    Rows without an id are drawn by a hash of their source and text.
    """
    return repeat_texts(docs)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, read back."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
