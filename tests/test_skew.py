"""A file, feed or segment holding a third of all rows must not land in one task."""

import datetime as dt

from pyspark.sql import functions as F

from memberstar.operators.keys import number_rows, sorted_checkpoint
from memberstar.plans.staging import stage_rows

# Made-up landed lines: one hot file holds a third of them.
HOT = "inbound/PX9999/2024/01/01/members_PX9999_20240101_0.csv"


def _lines(spark, n=30000):
    landed = dt.datetime(2024, 1, 2, 3, 0, 0)
    df = spark.range(1, n + 1).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit("PX9999")).otherwise(F.format_string("PX%04d", F.col("id") % 50)).alias("feed"),
        F.when(F.col("id") % 3 == 0, F.lit(HOT))
        .otherwise(F.format_string("inbound/PX%04d/2024/01/01/members_%d.csv", F.col("id") % 50, F.col("id") % 500))
        .alias("file_name"),
        F.when(F.col("id") % 3 == 0, F.col("id") / 3).otherwise(F.col("id")).cast("int").alias("line_no"),
        F.format_string("%d,male,25.5,1,no,northeast,%d.00", (F.col("id") % 50) + 18, F.col("id")).alias("line"),
        F.lit(landed).alias("landed_at"),
    )
    return df.repartition(6)


def test_hot_file_is_spread_over_partitions(spark):
    lines = _lines(spark)
    # small test data would be merged into one partition; look at the range partitioning itself
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ck = sorted_checkpoint(lines, ["file_name", "line_no", "line_id"])
    finally:
        spark.conf.set(key, before)
    sizes = [r[1] for r in ck.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1
    assert max(sizes) <= 3 * (sum(sizes) / len(sizes))
    keyed = number_rows(ck, {"k": None})["k"]
    assert keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 30000, 30000)


def test_staging_with_hot_file(spark):
    staged = stage_rows(_lines(spark)).rows
    hot = staged.filter(F.col("file_name") == HOT)
    assert hot.count() == 10000 - 1
    ids = staged.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).first()
    assert ids == (1, staged.count(), staged.count())
