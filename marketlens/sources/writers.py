"""Sinks for files that people open: delimited exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "utf-8") -> None:
    """Write a delimited file set with a header to ``path``, which must not exist yet.

    ``windows-1251`` needs ``spark.sql.legacy.javaCharsets=true``; it is set
    on the session for that write only.
    """
    spark = df.sparkSession
    key = "spark.sql.legacy.javaCharsets"
    previous = spark.conf.get(key, None)
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set(key, "true")
    try:
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
