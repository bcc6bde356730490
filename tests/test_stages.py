"""Stored stages follow their input; merges and buckets keep every row."""

import os

import pytest
from pyspark.sql import functions as F
from marketlens.plans import crawl, postings
from marketlens.sources import store


def test_new_input_rows_appear(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "postings_raw.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", f"{root}/{name}")
    raw = spark.read.parquet(f"{data_dir}/sf0.001/postings_raw.parquet").withColumn("_half", F.pmod(F.xxhash64("id"), F.lit(2)))
    raw.where("_half = 0").drop("_half").write.parquet(f"{root}/postings_raw.parquet")
    first = postings.posting_consolidation(spark, root).count()
    raw.where("_half = 1").drop("_half").write.mode("append").parquet(f"{root}/postings_raw.parquet")
    second = postings.posting_consolidation(spark, root).count()
    assert first < second == postings.posting_consolidation(spark, f"{data_dir}/sf0.001").count()


def test_buckets_need_whole_halves(spark, data_dir):
    with pytest.raises(ValueError, match="power of two"):
        crawl.adaptive_date_buckets(spark, f"{data_dir}/sf0.001", days=60)


def test_other_tables_leave_a_stage_alone(spark, tmp_path):
    root = str(tmp_path)
    spark.range(3).write.parquet(f"{root}/postings_raw.parquet")
    before = store.stage_dir(spark, root, "master", ["postings_raw"])
    spark.range(3).write.parquet(f"{root}/documents.parquet")
    assert store.stage_dir(spark, root, "master", ["postings_raw"]) == before
    spark.range(3).write.mode("append").parquet(f"{root}/postings_raw.parquet")
    assert store.stage_dir(spark, root, "master", ["postings_raw"]) != before


def test_a_version_is_its_stage(spark, tmp_path):
    built = []
    build = lambda: built.append(1) or spark.range(len(built) * 5)
    for stage, rows, versions in (("one", 5, [1]), ("one", 5, [1]), ("two", 10, [1, 2]), ("one", 5, [1, 2])):
        assert store.version_stage(spark, f"{tmp_path}/master", f"{tmp_path}/{stage}", build).count() == rows
        assert store.version_numbers(spark, f"{tmp_path}/master") == versions
