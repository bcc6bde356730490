"""Restartable incremental processing with Structured Streaming.

Every stream reads its table's files with the declared schema, runs with
``trigger(availableNow=True)`` (process what is there, then stop) and keeps
its progress in a checkpoint below the working folder, so a restart resumes
after the last committed batch.  Merging streams write one immutable table
version per batch id: a replayed batch finds its version complete and skips
it, and a batch only reads the previous batch's version, never the one it
writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import TABLES
from marketlens.sources.store import is_complete, path_exists, publish

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of one input table as a stream of appended rows."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> str | None:
    """Keep large keyed state off the JVM heap unless the session chose a store already.

    Returns the previous setting so the caller can restore it.
    """
    previous = spark.conf.get(STATE_STORE, None)
    if not previous or "HDFSBackedStateStoreProvider" in previous:
        spark.conf.set(STATE_STORE, ROCKSDB)
    return previous


def restore_state_store(spark: SparkSession, previous: str | None) -> None:
    """Put back the state-store setting returned by :func:`use_rocksdb_state`."""
    if previous is None:
        spark.conf.unset(STATE_STORE)
    else:
        spark.conf.set(STATE_STORE, previous)


def run_to_completion(stream_writer) -> None:
    """Process all available input, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def version_path(root: str, version: int) -> str:
    """Folder of one version of a stream-maintained table."""
    return f"{root}/v{version:06d}"


def merge_versions(stream: DataFrame, store: str, checkpoint: str,
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Fold the stream into a versioned table: version ``b + 1`` is ``merge(version b, batch b)``.

    A batch whose version is already complete is skipped, so replays after a
    restart change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = version_path(store, batch_id + 1)
        if is_complete(spark, target):
            return
        prev_path = version_path(store, batch_id)
        previous = spark.read.parquet(prev_path) if batch_id > 0 and is_complete(spark, prev_path) else None
        if batch_id > 0 and previous is None:
            previous = _latest_before(spark, store, batch_id)
        publish(spark, merge(previous, batch), target)

    run_to_completion(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def _latest_before(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    for b in range(batch_id, 0, -1):
        p = version_path(store, b)
        if is_complete(spark, p):
            return spark.read.parquet(p)
    return None


def latest_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version of a stream-maintained table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, store):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    done = [n for n in names if n.startswith("v") and is_complete(spark, f"{store}/{n}")]
    return f"{store}/{done[-1]}" if done else None


def first_seen(stream: DataFrame, key: str, known: DataFrame | None, out_path: str, checkpoint: str) -> None:
    """Append each key's first arriving row to ``out_path``, exactly once across restarts.

    Keys of ``known`` are never emitted (a stream-static anti join); the set
    of seen keys is streaming state in the checkpoint.
    """
    spark = stream.sparkSession
    previous = use_rocksdb_state(spark)
    try:
        if known is not None:
            stream = stream.join(known.select(key).distinct(), key, "left_anti")
        deduped = stream.dropDuplicates([key])
        run_to_completion(
            deduped.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    finally:
        restore_state_store(spark, previous)


def ingest_new_files(spark: SparkSession, src: str, dst: str, checkpoint: str,
                     transform: Callable[[DataFrame], DataFrame], glob: str = "*.html") -> None:
    """Handle each new saved page file once and append its rows to ``dst``; resumes after a stop.

    Files are read whole (one row per file, with its name) and passed to
    ``transform``; the file sink and the checkpoint make every file count
    exactly once, also when a batch is replayed.
    """
    pages = (
        spark.readStream.text(src, wholetext=True, pathGlobFilter=glob)
        .select(F.col("_metadata.file_name").alias("url"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
                F.col("value").alias("html"))
    )
    run_to_completion(
        transform(pages).writeStream.format("parquet").option("path", dst).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
