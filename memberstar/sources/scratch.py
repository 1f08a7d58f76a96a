"""Intermediate tables written once to shared storage and read back.

A written table cuts the lineage like a checkpoint, but it is columnar and
compressed, so later steps read only the columns they use, and it outlives any
executor. The tables lie in the session's checkpoint folder. They must stay
until the results built on them have been written; ``remove_scratch`` then
deletes those that this process made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from memberstar.session import checkpoint_dir

_written: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared checkpoint folder, removed by :func:`remove_scratch`."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _written.append(path)
    return path


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage now and return the written table."""
    path = scratch_path(df.sparkSession, name)
    # Steps read scratch tables whole, so statistics for skipping parts of them would be computed for nothing.
    df.write.option("compression", "zstd").option("parquet.column.statistics.enabled", "false").option(
        "parquet.size.statistics.enabled", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables made by this process; results not yet written lose their input."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(conf).delete(path, True)
