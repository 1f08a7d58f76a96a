"""Exactly-once micro-batch outputs for Structured Streaming ``foreachBatch`` sinks.

Each micro-batch writes its rows into a folder named by its batch id,
overwriting it; a batch Spark replays after a failure therefore replaces its
own earlier attempt instead of adding to it. State carried between batches
(for example the files already seen) is read only from the folders of earlier
batches, so a replayed batch sees exactly what its first attempt saw.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from memberstar.sources.tables import path_exists


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders and globs as they are, a single file as a one-file glob."""
    if any(ch in path for ch in "*?[{") or is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


# Every so many batches, a stream writes its whole state anew, so that later batches need not read all earlier ones.
COMPACT_EVERY = 100


class BatchOutputs:
    """Per-batch output folders ``root/<name>/batch=<id>`` of one streaming query."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self._dir(name)}/batch={batch_id:012d}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(name, batch_id))

    def batches(self, name: str, before: int | None = None, after: int | None = None) -> list[str]:
        """Finished batch folders of ``name`` (ids below ``before`` and above ``after`` when given), in batch order."""
        return list(self._finished(name, before, after))

    def _finished(self, name: str, before: int | None, after: int | None, newest_first: bool = False) -> Iterator[str]:
        base = self._dir(name)
        if not path_exists(self.spark, base):
            return
        p, fs = _hadoop(self.spark, base)
        leaves = [status.getPath().getName() for status in fs.listStatus(p)]
        ids = sorted((self.batch_id_of(leaf) for leaf in leaves if leaf.startswith("batch=")), reverse=newest_first)
        for bid in ids:
            wanted = (before is None or bid < before) and (after is None or bid > after)
            if wanted and path_exists(self.spark, self.batch_path(name, bid) + "/_SUCCESS"):
                yield self.batch_path(name, bid)

    def newest(self, name: str, before: int | None = None) -> str | None:
        """The last finished batch folder of ``name``."""
        return next(self._finished(name, before, None, newest_first=True), None)

    @staticmethod
    def batch_id_of(path: str) -> int:
        return int(path.rstrip("/").rsplit("=", 1)[1])

    def read(self, name: str, schema: str, before: int | None = None, after: int | None = None) -> DataFrame:
        """Union of the finished batches of ``name``; empty with ``schema`` when there are none."""
        paths = self.batches(name, before, after)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_compacted(self, name: str, compacted: str, schema: str, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, from the newest whole set in ``compacted`` and the batches of ``name`` after it.

        A whole set written by a batch stands for all batches up to that one, so
        few folders are opened however long the stream has run.
        """
        whole = self.newest(compacted, before)
        if whole is None:
            return self.read(name, schema, before)
        later = self.read(name, schema, before, after=self.batch_id_of(whole))
        return self.spark.read.schema(schema).parquet(whole).unionByName(later)
