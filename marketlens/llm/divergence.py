"""How far the word use of sources of one language lies apart, and by which terms.

Every group of texts (a language and source) gives each common term of its
language a smoothed probability.  The matrix of groups and terms is mostly zero
counts, and all zero counts of a group have the same probability.  It is cut
into blocks.  In each block a quadtree with 4 x 4 children marks quadrants
that hold any count.  It is walked for all pairs of groups together: where both
sides are empty, the difference is the number of columns times that of an empty
cell; only leaves with counts are compared cell by cell.

All numbers are whole, so results do not depend on how the work was spread.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import stored
from marketlens.session import ship_package

#: Documents of a language that must hold a term, and what is added to each count.
LEAST_DOCUMENTS, ADDED, SCALE = 30, 5, 1_000_000_000
#: Groups and terms of one block.
ROWS, COLUMNS = 64, 4_096
#: Terms that a task counts before it hands them on.
HELD = 400_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, documents) of a task's texts; a group also has a row without a term."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, documents) in counts.items():
            n = len(total) + 1
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array([None, *total], pa.binary()).cast(pa.string())]
            columns += [pa.array([0, *total.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, total)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.translate(_LETTERS).split()
            total, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            held -= len(total)
            total.update(words)
            documents.update(set(words))
            held += len(total)
            if held > HELD:
                yield from flush()
                held = 0
    yield from flush()


class Quadtree:
    """Which quadrants of a matrix of counts hold any, from cells (level 0) to the whole; each has 4 x 4 children."""

    def __init__(self, filled: np.ndarray):
        self.levels = [filled]
        while max(self.levels[-1].shape) > 1:
            rows, columns = (-(-n // 4) * 4 for n in self.levels[-1].shape)
            padded = np.zeros((rows, columns), bool)
            padded[: self.levels[-1].shape[0], : self.levels[-1].shape[1]] = self.levels[-1]
            self.levels.append(padded.reshape(rows // 4, 4, columns // 4, 4).any((1, 3)))

    def differences(self, values: np.ndarray, empty: np.ndarray) -> np.ndarray:
        """Sums over all columns of the absolute differences of each two rows.

        ``values`` are the cells; those without a count hold their row's ``empty``.
        """
        n, width = values.shape
        out = np.zeros((n, n), np.int64)
        a = b = c = np.zeros(1, np.int64)
        steps = np.indices((4, 4, 4)).reshape(3, 1, -1)
        for level in range(len(self.levels) - 1, -1, -1):
            filled, side = self.levels[level], 4**level
            some = filled[a, c] | filled[b, c]
            # both sides empty: all pairs of rows below these quadrants differ by the same amount in every column
            columns = np.zeros((filled.shape[0],) * 2, np.int64)
            np.add.at(columns, (a[~some], b[~some]), np.minimum(width, (c[~some] + 1) * side) - c[~some] * side)
            above = np.arange(n) // side
            out += columns[above[:, None], above[None]] * np.abs(empty[:, None] - empty[None])
            a, b, c = a[some], b[some], c[some]
            if level:
                a, b, c = ((4 * x[:, None] + s).ravel() for x, s in zip((a, b, c), steps))
                rows, columns = self.levels[level - 1].shape
                inside = (a <= b) & (b < rows) & (c < columns)
                a, b, c = a[inside], b[inside], c[inside]
        np.add.at(out, (a, b), np.abs(values[a, c] - values[b, c]))
        upper = np.triu(out, 1)
        return upper + upper.T


def _compare(block: pa.Table) -> pa.Table:
    """Differences between the groups of a block over its terms; groups introduce themselves by rows without a term."""
    table = block.to_pandas()
    heads = table[table.term.isna()].sort_values("row")
    cells = table[table.term.notna()]
    place = {r: i for i, r in enumerate(heads.row)}
    rows = cells.row.map(place).to_numpy(np.int64)
    # terms that many groups hold come first, so that empty quadrants are large
    codes, terms = cells.term.factorize()
    order = np.argsort(np.argsort(-np.bincount(codes, minlength=len(terms)), kind="stable"))
    columns = order[codes] if len(codes) else np.empty(0, np.int64)
    empty = heads.p.to_numpy(np.int64)
    values = np.repeat(empty[:, None], len(terms), 1)
    values[rows, columns] = cells.p.to_numpy(np.int64)
    filled = np.zeros(values.shape, bool)
    filled[rows, columns] = True
    sums = Quadtree(filled).differences(values, empty) if len(terms) else np.zeros((len(empty),) * 2, np.int64)
    # terms that none of these groups hold differ like empty cells; the first block counts all terms of the language
    missing = (int(heads.v.iloc[0]) if table.block.iloc[0] == 0 else 0) - len(terms)
    sums += missing * np.abs(empty[:, None] - empty[None])
    tile = heads.tile.to_numpy()
    lower, upper = table.i.iloc[0], table.j.iloc[0]
    # within a tile all pairs, between two tiles only those across
    a, b = np.nonzero((tile[:, None] != tile[None]) if lower != upper else ~np.eye(len(tile), dtype=bool))
    names = heads.source.to_numpy(object)
    return pa.table(
        [pa.array([heads.lang.iloc[0]] * len(a), pa.string()), pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(sums[a, b], pa.int64())],
        names=["lang", "source", "item", "value"],
    )


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) of the groups of ``docs`` (text, lang, source, any others).

    Part ``pair`` has every other source of the language with the summed
    difference in term probabilities, in billionths.  Part ``term`` has up to
    ``top`` terms that the group uses more than its language does, with the
    excess.  Terms are runs of letters, A-Z lower-cased, in at least
    ``least_documents`` documents of the language.  Nulls count as empty texts
    and names; a group without terms still takes part, and in a language
    without common terms all differences are 0.  Repeated rows each count.
    """
    ship_package(docs.sparkSession)
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = named.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")

    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("documents").alias("documents"))
    kept = stored(counts.drop("documents").join(common.where(F.col("documents") >= least_documents).drop("documents"), ["lang", "term"]), "common-terms")
    in_lang = kept.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("count").alias("n_all"))
    in_group = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    order = Window.partitionBy("lang").orderBy("source")
    groups = stored(
        counts.where("term is null")
        .select("lang", "source")
        .join(in_group, ["lang", "source"], "left")
        .join(in_lang, "lang", "left")
        .fillna(0, ["n", "v", "n_all"])
        .withColumn("row", F.row_number().over(order) - 1)
        .withColumn("tiles", F.floor((F.count("*").over(Window.partitionBy("lang")) - 1) / ROWS).cast("int")),
        "groups",
    )

    def probability(count: str, total: str) -> str:
        return f"coalesce(1L + (cast({count} + {ADDED} as decimal(20)) * {SCALE} div nullif({total} + {ADDED} * v, 0)), 0L)"

    cells = stored(
        kept.join(groups, ["lang", "source"]).withColumns({"p": F.expr(probability("count", "n")), "q": F.expr(probability("all", "n_all"))}), "term-probabilities"
    )
    blocks = F.floor(F.col("v") / COLUMNS).cast("int")
    heads = groups.withColumns({"term": F.lit(None).cast("string"), "p": F.expr(probability("0", "n")), "block": F.explode(F.sequence(F.lit(0), blocks))})
    dealt = cells.withColumn("block", F.pmod(F.hash("term"), blocks + 1)).select(heads.columns).unionByName(heads)
    tile = F.floor(F.col("row") / ROWS).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles")), lambda t: F.struct(F.least(t, tile).alias("i"), F.greatest(t, tile).alias("j")))
    pair = (
        dealt.withColumn("pair", F.explode(pairs))
        .select("lang", "source", "term", "row", tile.alias("tile"), "v", "p", "block", "pair.i", "pair.j")
        .groupBy("lang", "i", "j", "block")
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    term = cells.where("count > 0 and p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked(pair, "pair").unionByName(ranked(term, "term").where(F.col("rank") <= top))


def document_divergence(spark, root: str) -> DataFrame:
    """Divergence of all sources of the table ``documents``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
