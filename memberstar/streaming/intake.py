"""Continuous intake: landing volume, data-quality counts and validation into the core tables.

Landed lines arrive as a Structured Streaming file source, and a file counts
only from its earliest delivery. The hourly counts keep one row per delivery
and choose each file's earliest one when they are read, so neither the order of
arrival nor the cut of the batches matters. The load into the core tables has
to decide at once: it keeps the first landed_at seen for each file name as
state, and a later delivery of a known file adds nothing, however late it
arrives; lines of the first delivery in a later micro-batch still count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.plans.append_load import AppendStore, append_load
from memberstar.plans.staging import type_and_label
from memberstar.sources.intake import field_columns, utc_date, utc_hour
from memberstar.sources.tables import TABLE_SCHEMAS
from memberstar.streaming.batches import COMPACT_EVERY, BatchOutputs, stream_path

SEEN_SCHEMA = "file_name string, first_landed timestamp"
# Output holding the whole set of seen files, written every so many batches.
SEEN_ALL = "seen_all"
# Landing files a micro-batch takes at most, so that a backlog is worked off in bounded steps.
MAX_FILES_PER_BATCH = 1000


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Landed lines under ``path`` (a folder of landing files, or one file) as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["intake_lines"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_until_drained(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available in micro-batches, then stop; restarts resume from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def seen_before(outputs: BatchOutputs, batch_id: int) -> DataFrame:
    """Every file of the batches before ``batch_id``, with the landed_at that counts."""
    seen = outputs.read_compacted("seen", SEEN_ALL, SEEN_SCHEMA, before=batch_id)
    return seen.groupBy("file_name").agg(F.min("first_landed").alias("first_landed"))  # a file stands in every batch that had it


def first_delivery_lines(batch: DataFrame, outputs: BatchOutputs, batch_id: int,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Lines of ``batch`` that belong to their file's earliest delivery; records the batch's files.

    The files are written before the lines are joined with them, so that the join
    can split a file that holds most of a batch.

    Every ``compact_every``-th batch also writes the whole set of seen files,
    so later batches read that one set and the few batches after it rather
    than every earlier batch's folder.
    """
    seen = seen_before(outputs, batch_id)
    here = batch.groupBy("file_name").agg(F.min("landed_at").alias("_batch_first"))
    firsts = here.join(seen, "file_name", "left").select(
        "file_name", F.coalesce("first_landed", "_batch_first").alias("first_landed"))
    outputs.write(firsts, "seen", batch_id)
    mine = outputs.spark.read.schema(SEEN_SCHEMA).parquet(outputs.batch_path("seen", batch_id))
    if (batch_id + 1) % compact_every == 0:
        outputs.write(seen.unionByName(mine).distinct(), SEEN_ALL, batch_id)
    return batch.join(mine, "file_name").filter(F.col("landed_at") == F.col("first_landed")).drop("first_landed")


def landing_counts(stream: DataFrame, outputs: BatchOutputs) -> DataFrame:
    """Deliveries and lines per feed and UTC landing day, redeliveries and late files included."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("feed", utc_date("landed_at").alias("landing_day"), "file_name", "landed_at").agg(
            F.count(F.lit(1)).alias("lines"))
        outputs.write(partial, "deliveries", batch_id)

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    schema = "feed string, landing_day date, file_name string, landed_at timestamp, lines bigint"
    return outputs.read("deliveries", schema).groupBy("feed", "landing_day").agg(
        F.count_distinct("file_name", "landed_at").alias("deliveries"), F.sum("lines").cast("bigint").alias("lines"))


def reject_counts_by_hour(stream: DataFrame, outputs: BatchOutputs) -> DataFrame:
    """Staged and rejected rows per feed and landing hour, from each file's earliest delivery."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = type_and_label(batch.select("feed", "file_name", "landed_at", "line_no", *field_columns("line")))
        member = F.col("line_no") != 1
        partial = labelled.groupBy("feed", "file_name", "landed_at").agg(
            F.count_if(member).alias("staged_rows"),
            F.count_if(member & F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        )
        outputs.write(partial, "delivery_counts", batch_id)

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    schema = "feed string, file_name string, landed_at timestamp, staged_rows bigint, rejected_rows bigint"
    # A file has one row per delivery and batch, so the window is small.
    earliest = F.min("landed_at").over(Window.partitionBy("file_name"))
    deliveries = outputs.read("delivery_counts", schema).withColumn("_earliest", earliest)
    staged = deliveries.filter((F.col("landed_at") == F.col("_earliest")) & (F.col("staged_rows") > 0))
    return staged.groupBy("feed", utc_hour("landed_at").alias("landing_hour")).agg(
        F.sum("staged_rows").cast("bigint").alias("staged_rows"),
        F.sum("rejected_rows").cast("bigint").alias("rejected_rows"),
    )


def intake_to_core(stream: DataFrame, outputs: BatchOutputs, run_ts: _dt.datetime) -> DataFrame:
    """Validate landing lines continuously, appending rejects and valid members to the core tables.

    Each micro-batch is one appending load (ids continue after earlier
    batches). Returns every staged line with its reject reason.
    """
    core = AppendStore(outputs.spark, outputs.root + "/core")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = first_delivery_lines(batch, outputs, batch_id)
        append_load(lines, core, f"{batch_id:012d}", run_ts)
        batch.unpersist()

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    raw = core.read("insurance_raw")
    if raw is None:
        return outputs.spark.createDataFrame([], "file_name string, line_no int, reject_reason string")
    rejects = core.read("insurance_rejects").select("row_id", "reject_reason")
    return raw.select("row_id", "file_name", "line_no").join(rejects, "row_id", "left").select(
        "file_name", "line_no", "reject_reason")
