"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight; the
smallest keys of a source are a weighted sample of it.  A source whose target
exceeds its size is first taken whole as often as fits (complete epochs), then
documents follow in the order of their keys until the rest of the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import SPACE, running_sums, stored

WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), which has one row for each source.

    Sources in the order of their code points, null last, weigh ``weights`` in
    turn.  They share ``share`` times the total size by weight; no target
    exceeds ``limit`` times its source's size, and what is cut off is shared by
    the others.  Capped sources are those with the lowest limit for their weight.
    """
    everything = Window.partitionBy()
    up_to = Window.orderBy("_ratio", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sizes.withColumn("_order", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_order") % len(weights) + 1).cast("int")))
    return (
        weighed.withColumn("_limit", F.col("source_size") * F.lit(float(limit)))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumns({"_total": F.sum("source_size").over(everything) * F.lit(float(share)), "_all": F.sum("_weight").over(everything)})
        .withColumns({"_capped": F.sum("_limit").over(up_to) - F.col("_limit"), "_used": F.sum("_weight").over(up_to) - F.col("_weight")})
        # the level at which this source and all with a higher limit share what lower ones leave
        .withColumn("_level", (F.col("_total") - F.col("_capped")) / (F.col("_all") - F.col("_used")))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
        .select("source", "source_size", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), "_limit")).alias("target"))
    )


def draw_key(seed: int) -> Column:
    """The exponential key of a row (doc_id, weight); small keys are drawn first."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / F.coalesce("weight", F.lit(1.0))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """Add source_size, target and ``copies`` to ``docs`` (doc_id, source, size, weight, any others).

    ``copies`` says how often the mix takes the document: each source's taken
    sizes are within half a document of its target, and no document is taken
    more than ``limit`` (rounded up) times.  The draw depends on the seed and
    the ids alone, so reruns agree.  Null is a source of its own; a document of
    size 0 is taken with every complete epoch.  Weights must be positive; null
    means 1.
    """
    docs = docs.drop("source_size", "target", "copies")
    keyed = docs.withColumn("_key", draw_key(seed))
    drawn = running_sums(keyed, ["source"], ["_key", "doc_id"], "size")
    sizes = stored(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, weights, share, limit).withColumnRenamed("source", "_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - F.col("_epochs") * F.col("source_size")
    return (
        drawn.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_epochs", epochs)
        .withColumn("copies", (F.col("_epochs") + (F.col("_before") + F.col("size") / 2 < rest).cast("long")).cast("long"))
        .select(*docs.columns, "source_size", "target", "copies")
    )


def repeat_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, any others) as often as the mix takes them.

    Rows without an id are drawn by a hash of their source and text; rows with
    the same id and source share their fate.  A null text has size 0.  The mix
    takes each source's rows in the order of their keys, so the last key that it
    takes tells for every row whether it belongs: texts are never shuffled.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("text"), "source", "text"))
    named = measured(docs.select(F.struct("*").alias("_row"), ids.alias("doc_id"), "source", "text"))
    order = F.struct(draw_key(seed).alias("key"), F.col("doc_id").alias("id"))
    taken = mix(stored(named.select("doc_id", "source", "size", "weight"), "document-sizes"), seed=seed)
    counted = taken.groupBy("source", "copies").agg(F.max(order).alias("last"))
    # of a source's two numbers of copies, the larger goes to all rows up to the last that has it
    limits = counted.groupBy(F.col("source").alias("_source")).agg(F.min("copies").alias("least"), F.max(F.struct("copies", "last")).alias("most"))
    copies = F.when(order <= F.col("most.last"), F.col("most.copies")).otherwise(F.col("least"))
    placed = named.join(stored(limits, "mix-limits"), F.col("source").eqNullSafe(F.col("_source")))
    return placed.select("_row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("_row.*")


def measured(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words between ASCII white space) and ``weight`` (quality, from 1 to 4) to ``docs``.

    The weight grows with the share of bytes that belong to words without
    markup symbols, so clean prose is drawn first.
    """
    text = F.coalesce("text", F.lit(""))
    symbols = F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>!]", ""))
    clean = F.greatest(F.lit(0.0), 1 - 10 * symbols / F.greatest(F.octet_length(text), F.lit(1)))
    return docs.withColumns({"size": F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long"), "weight": 1 + 3 * clean})


def document_mix(spark, root: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes, repeats counted."""
    docs = measured(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "source", "size", "weight")
    return mix(stored(docs, "document-sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
