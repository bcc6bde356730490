"""Readers for the input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of one input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root`` with its declared schema.

    Tables without a declared schema (fixed dimension tables of other
    projects) are read as stored.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
