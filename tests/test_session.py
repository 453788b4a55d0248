"""Session settings of warehouse jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestar.session import apply_warehouse_conf


def test_tasks_read_bounded_parts_of_a_large_shuffle(spark):
    apply_warehouse_conf(spark)
    # Random numbers do not compress: these rows are about 250 MB of shuffle data.
    rows = spark.range(10_000_000).select("id", F.array(F.rand(1), F.rand(2), F.rand(3)).alias("noise")).repartition("id")
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"), F.max("noise")).collect()
    assert sum(t.n for t in tasks) == 10_000_000
    assert max(t.n for t in tasks) < 1_000_000


def test_a_join_deals_a_hot_key_over_several_tasks(spark):
    apply_warehouse_conf(spark)
    # About 40 MB of shuffle data, all with one key, among other keys with a row each.
    rows = spark.range(1_600_000).select(
        F.when(F.col("id") % 1000 == 0, F.col("id")).otherwise(1).alias("key"), F.array(F.rand(1), F.rand(2), F.rand(3)).alias("noise"))
    names = spark.range(1_600_000).select(F.col("id").alias("key"), F.col("id").cast("string").alias("name"))
    joined = rows.join(names.hint("merge"), "key", "left").select(F.spark_partition_id().alias("task"), "noise", "name")
    tasks = joined.groupBy("task").agg(F.count("name").alias("n"), F.max("noise")).collect()
    assert sum(t.n for t in tasks) == 1_600_000
    assert max(t.n for t in tasks) < 1_000_000


def test_tasks_read_bounded_parts_of_large_files(spark, tmp_path):
    apply_warehouse_conf(spark)
    # One file of about 80 MB, in parts that can be read apart.
    (spark.range(0, 10_000_000, 1, 1).select(F.rand(1).alias("noise"))
     .write.option("parquet.block.size", 8 << 20).parquet(f"{tmp_path}/rows"))
    # Large tables fill every task up to the limit, however many cores there are.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = spark.read.parquet(f"{tmp_path}/rows")
        tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count("noise").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(t.n for t in tasks) == 10_000_000
    assert max(t.n for t in tasks) < 6_000_000
