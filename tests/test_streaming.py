import tempfile

from pyspark.sql import functions as F

from marketlens.operators import postings as P
from marketlens.operators import timeseries as T
from marketlens.plans import streams
from marketlens.schemas import TABLES


def write_batches(spark, source, name, batches):
    """Write each batch as its own file of the ``name`` table folder under a fresh root."""
    root = tempfile.mkdtemp(prefix="marketlens-stream-")
    for i, part in enumerate(batches):
        part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


def split(df, n):
    keyed = df.withColumn("_b", F.abs(F.xxhash64(*df.columns)) % n)
    return [keyed.filter(F.col("_b") == i).drop("_b") for i in range(n)]


def test_stream_master_equals_batch_master_after_restart(spark, data_dir):
    raw = spark.read.schema(TABLES["postings_raw"]).parquet(f"{data_dir}/sf0.001/postings_raw.parquet")
    parts = split(raw, 3)
    root = write_batches(spark, raw, "postings_raw", parts[:2])
    streams.posting_stream_consolidation(spark, root, max_files=1)
    # A restart with one more file resumes after the committed batches.
    parts[2].coalesce(1).write.mode("append").parquet(f"{root}/postings_raw.parquet")
    got = streams.posting_stream_consolidation(spark, root, max_files=1)
    want = P.consolidate_postings(P.with_posting_id(P.valid_shards(raw)))
    cols = got.columns
    assert sorted(got.collect()) == sorted(want.select(*cols).collect())


def test_new_keys_emitted_once_across_restarts(spark, data_dir):
    raw = spark.read.schema(TABLES["postings_raw"]).parquet(f"{data_dir}/sf0.001/postings_raw.parquet")
    parts = split(raw, 2)
    root = write_batches(spark, raw, "postings_raw", parts[:1])
    streams.posting_stream_new_keys(spark, root, max_files=1)
    parts[1].coalesce(1).write.mode("append").parquet(f"{root}/postings_raw.parquet")
    streams.posting_stream_new_keys(spark, root, max_files=1)
    out = streams.posting_stream_new_keys(spark, root, max_files=1)
    ids = [r[0] for r in out.select("id").collect()]
    valid = raw.select(P.whole_number("id").alias("id")).filter("id is not null").distinct().count()
    assert len(ids) == len(set(ids)) == valid


def test_daily_stream_is_order_free(spark, data_dir):
    snaps = spark.read.schema(TABLES["count_snapshots"]).parquet(f"{data_dir}/sf0.001/count_snapshots.parquet")
    parts = split(snaps, 3)
    root = write_batches(spark, snaps, "count_snapshots", [parts[2], parts[0], parts[1]])
    got = streams.snapshot_stream_daily(spark, root, max_files=1)
    want = T.load_snapshots(snaps).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_saved_page_files_are_ingested_once(spark):
    import os

    from marketlens.operators import extract as X
    from marketlens.streaming.incremental import ingest_new_files

    src = tempfile.mkdtemp(prefix="pages-src-")
    out = tempfile.mkdtemp(prefix="pages-out-")
    # Made-up section pages, each with one course card.
    page = ('<div class="breadcrumbs"><span class="breadcrumb_last">S{0}</span></div>'
            '<div class="tab-course-items-sticky"><div class="tab-course-item" data-course="{0}"></div></div>')

    def cards(pages):
        return X.page_cards(pages).filter("is_card").select("url", "course")

    for i in range(2):
        with open(os.path.join(src, f"sec{i}.html"), "w") as fh:
            fh.write(page.format(i))
    ingest_new_files(spark, src, f"{out}/rows", f"{out}/ckpt", cards)
    with open(os.path.join(src, "sec2.html"), "w") as fh:
        fh.write(page.format(2))
    ingest_new_files(spark, src, f"{out}/rows", f"{out}/ckpt", cards)
    ingest_new_files(spark, src, f"{out}/rows", f"{out}/ckpt", cards)
    rows = sorted((r["url"], r["course"]) for r in spark.read.parquet(f"{out}/rows").collect())
    assert rows == [("sec0.html", "0"), ("sec1.html", "1"), ("sec2.html", "2")]


def test_catalogue_ingest_handles_each_section_once(spark, data_dir):
    from marketlens.plans import catalogue

    pages = spark.read.schema(TABLES["web_pages"]).parquet(f"{data_dir}/sf0.01/web_pages.parquet")
    log = spark.read.schema(TABLES["fetch_log"]).parquet(f"{data_dir}/sf0.01/fetch_log.parquet")
    parts = split(pages, 3)
    root = write_batches(spark, pages, "web_pages", parts[:2])
    log.coalesce(1).write.parquet(f"{root}/fetch_log.parquet")
    streams.catalogue_incremental_ingest(spark, root, max_files=1)
    parts[2].coalesce(1).write.mode("append").parquet(f"{root}/web_pages.parquet")
    streams.catalogue_incremental_ingest(spark, root, max_files=1)
    got = streams.catalogue_incremental_ingest(spark, root, max_files=1)
    done = {r["item"].strip() for r in log.filter("log = 'sections_done'").collect()}
    batch = catalogue.card_rows(spark, f"{data_dir}/sf0.01").filter("is_card")
    want_urls = {r["url"] for r in batch.collect()} - done
    got_rows = got.collect()
    assert {r["url"] for r in got_rows} == want_urls
    per_url = {}
    for r in got_rows:
        per_url.setdefault(r["url"], []).append(r["course"])
    latest = {}
    for r in batch.collect():
        latest.setdefault(r["url"], []).append(r["course"])
    for url, courses in per_url.items():
        assert len(courses) == len(latest[url])
