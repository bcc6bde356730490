"""Streaming jobs: new posting ids, a stream-maintained master, daily counts and catalogue ingest.

Each job runs its stream to completion over what is available (resuming from
its checkpoint) and returns the table the stream maintains.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import extract as X
from marketlens.operators import keys as K
from marketlens.operators import postings as P
from marketlens.operators import timeseries as T
from marketlens.sources.store import is_complete, list_dirs, publish, remove_own, work_dir
from marketlens.sources.tables import read_table
from marketlens.streaming import incremental as S


def posting_stream_new_keys(spark: SparkSession, root: str, known: DataFrame | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Each valid posting id emitted once, the first time it arrives, across restarts."""
    base = work_dir(spark, root, "streams/new_keys")
    rows = S.read_table_stream(spark, root, "postings_raw", max_files)
    ids = rows.select(P.whole_number("id").alias("id"), "shard", "fetched_at").filter(F.col("id").isNotNull())
    S.first_seen(ids, "id", known, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def _merge_postings(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = P.with_posting_id(P.valid_shards(batch))
    rows = rows.select("id", *[c for c in P.POSTING_FIELDS], "shard", "fetched_at")
    if previous is None:
        return P.consolidate_postings(rows)
    # The kept row is the maximum of a total order, so folding batch by batch
    # keeps the same row as consolidating all rows at once.  Only ids that
    # arrive in this batch are consolidated again; the rest pass through.
    ids = rows.select("id").distinct()
    untouched = previous.join(ids, "id", "left_anti")
    touched = previous.join(ids, "id", "left_semi")
    return untouched.unionByName(P.consolidate_postings(touched.unionByName(rows)))


def posting_stream_consolidation(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The master posting table maintained batch by batch, one version per batch."""
    base = work_dir(spark, root, "streams/master")
    S.merge_versions(S.read_table_stream(spark, root, "postings_raw", max_files), f"{base}/versions", f"{base}/checkpoint",
                     _merge_postings)
    latest = S.latest_version(spark, f"{base}/versions")
    return spark.read.parquet(latest).select("id", "name", "salary", "key_skills", "specializations", "description",
                                             "url", "counters", "shard", "fetched_at")


def _snapshot_order() -> list:
    return [F.col("taken_at").desc(), F.col("counts").desc_nulls_last(), F.col("file_name").desc()]


def _merge_daily(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.withColumn("date", F.to_date("taken_at")).select(*T.SERIES, "date", "label", "counts", "taken_at",
                                                                  "file_name")
    keys = [*T.SERIES, "date"]
    if previous is None:
        return K.keep_latest(rows, keys, _snapshot_order())
    # Only the (series, day) keys of this batch can change; the rest pass through.
    touched_keys = rows.select(*keys).distinct()
    untouched = previous.join(touched_keys, keys, "left_anti")
    touched = previous.join(touched_keys, keys, "left_semi")
    return untouched.unionByName(K.keep_latest(touched.unionByName(rows), keys, _snapshot_order()))


def snapshot_stream_daily(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Latest daily count per series while snapshot rows arrive, late re-exports included."""
    base = work_dir(spark, root, "streams/daily")
    S.merge_versions(S.read_table_stream(spark, root, "count_snapshots", max_files), f"{base}/versions", f"{base}/checkpoint",
                     _merge_daily)
    latest = S.latest_version(spark, f"{base}/versions")
    return spark.read.parquet(latest).select(*T.SERIES, "date", "label", "counts")


def catalogue_incremental_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Catalogue section pages ingested as they are saved, each section handled once.

    URLs in the input ``sections_done`` ledger (as it was when the job first
    ran) are removed by a stream-static anti join.  A page counts as a
    section once parsing finds cards or breadcrumbs, so a blocked page never
    uses up its URL.  Each batch keeps one section page for every URL that no
    earlier batch handled, and writes its card rows and its handled sections
    under its batch id, so a replayed batch finds the same folders.
    """
    base = work_dir(spark, root, "streams/catalogue")
    cards_root, handled_root = f"{base}/cards", f"{base}/sections_done"
    done_path = f"{base}/ledger_at_start"
    if not is_complete(spark, done_path):
        done = K.ledger_keys(read_table(spark, root, "fetch_log"), ["sections_done"], numeric=False, out="url")
        publish(spark, done, done_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cards_path, handled_path = f"{cards_root}/batch={batch_id}", f"{handled_root}/batch={batch_id}"
        if is_complete(spark, cards_path) and is_complete(spark, handled_path):
            return
        scratch = f"{base}/scratch-{uuid.uuid4().hex}"
        X.page_cards(batch.dropDuplicates(["url", "html"])).write.parquet(scratch)
        staged = spark.read.parquet(scratch)
        # Two pages of a URL can be saved at the same time, so the hash decides between them.
        sections = staged.filter("is_card or has_breadcrumbs").groupBy("url").agg(F.max(F.struct("fetched_at", "page")).alias("_kept"))
        before = [f"{handled_root}/batch={b}" for b in _batch_ids(spark, handled_root) if b < batch_id]
        if before:
            sections = sections.join(spark.read.parquet(*before), "url", "left_anti")
        chosen = sections.select("url", "_kept.page")
        cards = staged.filter("is_card").join(chosen, ["url", "page"], "left_semi")
        publish(spark, cards.select("url", "course", "course_title", "price", "school"), cards_path)
        publish(spark, sections.select("url"), handled_path)
        remove_own(spark, scratch)

    pages = S.read_table_stream(spark, root, "web_pages", max_files).filter(F.col("site") == "catalogue")
    pages = pages.join(spark.read.parquet(done_path), "url", "left_anti")
    S.run_to_completion(pages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint"))
    parts = [f"{cards_root}/batch={b}" for b in _batch_ids(spark, cards_root)]
    parts = [p for p in parts if is_complete(spark, p)]
    if not parts:
        return spark.createDataFrame([], "url string, course string, course_title string, price string, school string")
    return spark.read.parquet(*parts)


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_dirs(spark, path):
        if name.startswith("batch=") and name[6:].isdigit():
            out.append(int(name[6:]))
    return sorted(out)
