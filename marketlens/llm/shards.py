"""Even shards that all have the mixture of sources of the whole corpus.

Rows are shuffled within each source by a seeded hash and ranked there; a
row's fractional rank is its rank over the size of its source.  Ordered by
fractional rank, all sources advance in step, so cutting that order into equal
runs gives every shard its share of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import running_sums, stored


def interleave(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0) to ``rows`` (doc_id, source, any others).

    Shards differ by one row at most, and by about one row of each source.
    Null is a source of its own.  Rows with equal ids fall in any order, and
    equal texts are spread like any others.  With fewer rows than shards, some
    shards stay empty.
    """
    rows = rows.drop("shard", "slot")
    keyed = rows.withColumns({"_one": F.lit(1).cast("long"), "_shuffled": F.xxhash64(F.lit(seed), "doc_id")})
    ranked = running_sums(keyed, ["source"], ["_shuffled", "doc_id"], "_one").withColumnRenamed("_before", "_rank")
    sizes = ranked.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_size"))
    placed = ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = stored(placed.drop("_rank", "_size", "_source"), "fractional-ranks")
    ordered = running_sums(placed, [], ["_fraction", "_shuffled", "doc_id"], "_one")
    n = placed.count()
    shard = F.expr(f"(_before * {shards}L) div {max(n, 1)}L")
    first = F.expr(f"(_shard * {n}L + {shards - 1}L) div {shards}L")
    return ordered.withColumn("_shard", shard).select(*rows.columns, F.col("_shard").cast("int").alias("shard"), (F.col("_before") - first).alias("slot"))


def document_shards(spark, root: str) -> DataFrame:
    """All ``documents`` in eight shards with equal counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(stored(docs, "document-sizes"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
