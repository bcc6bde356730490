"""Durable outputs: the working folder, versioned tables, materialized stages and ledgers.

All outputs live below one working folder.  It is read from the session
(``spark.marketlens.warehouse``, else ``spark.checkpoint.dir``), so on a
cluster it is the shared folder the cluster names; a fresh folder is only
chosen when running in local mode with neither setting present.  Each input
root gets its own sub-folder, so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_CODE_FINGERPRINT: str | None = None


def code_fingerprint() -> str:
    """Short hash of this package's source, so stored stages from older code are never reused."""
    global _CODE_FINGERPRINT
    if _CODE_FINGERPRINT is None:
        h = hashlib.sha1()
        pkg = Path(__file__).resolve().parent.parent
        for path in sorted(pkg.rglob("*.py")):
            h.update(path.relative_to(pkg).as_posix().encode())
            h.update(path.read_bytes())
        _CODE_FINGERPRINT = h.hexdigest()[:10]
    return _CODE_FINGERPRINT


def _working_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.marketlens.warehouse", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/marketlens"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for marketlens outputs")
    root = tempfile.mkdtemp(prefix="marketlens-")
    spark.conf.set("spark.marketlens.warehouse", root)
    return root


def work_dir(spark: SparkSession, root: str, job: str) -> str:
    """Folder for the outputs of ``job`` run over the input tables under ``root``."""
    key = hashlib.sha1(os.path.abspath(root).encode() if "://" not in root else root.encode()).hexdigest()[:12]
    return f"{_working_root(spark)}/{key}/{job}"


def stage_dir(spark: SparkSession, root: str, stage: str, tables: list[str]) -> str:
    """Folder of a stored stage for the input ``tables`` as they are now.

    The name carries a hash of the paths, sizes and times of the tables' files,
    so a stage is rebuilt once any of them changes; other tables don't matter.
    """
    found = []
    for table in tables:
        fs, path = hadoop_fs(spark, f"{root.rstrip('/')}/{table}.parquet")
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]
    return f"{work_dir(spark, root, 'stages')}/{digest}/{stage}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists (any Hadoop file system)."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, sorted; none when it is absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written folder has its success marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def publish(spark: SparkSession, df: DataFrame, target: str) -> bool:
    """Write ``df`` to a fresh folder and rename it to ``target``.

    Returns False when another writer published ``target`` first; the fresh
    folder, made by this call, is then removed.  Readers never see a
    half-written ``target``.
    """
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    df.write.parquet(staging, compression="zstd")
    fs, src = hadoop_fs(spark, staging)
    _, dst = hadoop_fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.exists(dst) and fs.rename(src, dst):
        return True
    fs.delete(src, True)
    return False


def materialize(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a stored stage if it is complete; otherwise build, store and read it.

    The path carries the code fingerprint, so a stage is only reused by the
    code that wrote it.  Nested types survive the Parquet round trip.
    """
    full = f"{path}-{code_fingerprint()}"
    if not is_complete(spark, full):
        publish(spark, build(), full)
    return spark.read.parquet(full)


# ---------------------------------------------------------------- versions


def _version_name(number: int) -> str:
    return f"v{number:06d}"


def version_numbers(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Version numbers under a versioned root, complete ones only by default."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            if not complete_only or is_complete(spark, f"{root}/{name}"):
                out.append(int(name[1:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Save ``df`` as a new immutable version under ``root`` and return its number.

    Earlier versions are never touched.  The data is written to a staging
    folder first and renamed to the next free version number, so concurrent
    writers never share a number and readers never see a partial version.
    """
    spark = df.sparkSession
    if version is not None:
        path = f"{root}/{_version_name(version)}"
        if not is_complete(spark, path):
            publish(spark, df, path)
        return version
    staged = f"{root}/.staging-{uuid.uuid4().hex}"
    df.write.parquet(staged, compression="zstd")
    fs, src = hadoop_fs(spark, staged)
    while True:
        existing = version_numbers(spark, root, complete_only=False)
        version = (existing[-1] + 1) if existing else 1
        _, dst = hadoop_fs(spark, f"{root}/{_version_name(version)}")
        if fs.exists(dst):
            continue  # another writer took this number; try the next one
        if fs.rename(src, dst):
            return version
        if not fs.exists(dst):
            raise OSError(f"could not publish {staged} as {root}/{_version_name(version)}")


def version_stage(spark: SparkSession, root: str, stage: str, build) -> DataFrame:
    """The version that holds a stage's result; built and saved as a new version on first use.

    The version is the stage's only copy: a small note beside the stage says
    which one it is.
    """
    note = f"{stage}-{code_fingerprint()}-version"
    if not is_complete(spark, note):
        number = write_version(build(), root)
        publish(spark, spark.range(number, number + 1), note)
    return read_version(spark, root, spark.read.parquet(note).first()[0])


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """Read version ``version``, or the newest complete one; None when there is none."""
    numbers = version_numbers(spark, root)
    if not numbers:
        return None
    if version is None:
        version = numbers[-1]
    return spark.read.parquet(f"{root}/{_version_name(version)}")


def fresh_path(spark: SparkSession, root: str, job: str) -> str:
    """A new, unused folder below the job's working folder (one per run; nothing is overwritten)."""
    return f"{work_dir(spark, root, job)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


# ---------------------------------------------------------------- ledgers


def read_ledger(spark: SparkSession, path: str, schema: str = "item string") -> DataFrame:
    """An append-only ledger of keys; an absent ledger is an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_ledger(df: DataFrame, path: str, key: str) -> None:
    """Append keys of ``df`` not yet in the ledger, so re-running appends nothing."""
    spark = df.sparkSession
    current = read_ledger(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields))
    new = df.dropDuplicates([key]).join(current.select(key), key, "left_anti")
    # The ledger's files are listed when the plan is built, so the appended
    # files are never read back by this same job.
    new.write.mode("append").parquet(path)
