"""Session helpers: make the library importable in Python workers.

Operators that run Python inside tasks (pandas functions over groups or
partitions) need ``marketlens`` on the executors.  On a cluster this is
usually done with ``--py-files``; :func:`ship_package` does the same from the
session, once per Spark context, by adding a zip of the package.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Spark context's Python files (idempotent)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    fd, path = tempfile.mkstemp(prefix="marketlens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(path)
    _SHIPPED.add(key)
