"""Watching senders as their files land: who falls silent, and which redeliveries differ from the original."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberstar.streaming.batches import BatchOutputs
from memberstar.streaming.intake import run_until_drained

LONGEST_PAUSE = _dt.timedelta(days=14)

STATE_SCHEMA = "feed string, last_landed_at timestamp, alerted boolean, clock timestamp"
ALERT_SCHEMA = "feed string, last_landed_at timestamp, raised_at timestamp"
RESUMED_SCHEMA = "feed string, last_landed_at timestamp, resumed_at timestamp"


def _longer(start: Column, end: Column, pause: _dt.timedelta) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > pause // _dt.timedelta(microseconds=1)


def silent_senders(stream: DataFrame, outputs: BatchOutputs, pause: _dt.timedelta = LONGEST_PAUSE) -> DataFrame:
    """Silences of more than ``pause`` after one of a feed's landings: feed, last_landed_at and resumed_at.

    The clock is the latest landing of any feed. An alert is written in the batch
    in which the pause has passed, once, and the landing that ends the silence in
    its own batch. State is one row a feed, written by each batch and read by the
    next, so a replayed batch starts from what its first attempt saw. Batches must
    come in landing order; a landing before its feed's last one is left out.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = outputs.newest("state", before=batch_id)
        spark = outputs.spark
        state = spark.read.schema(STATE_SCHEMA).parquet(earlier) if earlier else spark.createDataFrame([], STATE_SCHEMA)
        landed = batch.select("feed", "landed_at").distinct().join(state.select("feed", "last_landed_at"), "feed", "left")
        landings = landed.filter("last_landed_at IS NULL OR landed_at > last_landed_at").select("feed", "landed_at", F.lit(False).alias("alerted"))
        landings = landings.union(state.select("feed", "last_landed_at", "alerted"))
        clock = F.lit(max((t for t in (batch.agg(F.max("landed_at")).first()[0], state.agg(F.max("clock")).first()[0]) if t), default=None)).cast("timestamp")
        in_order = Window.partitionBy("feed").orderBy("landed_at")  # one row a delivery of this batch
        followed = landings.withColumn("next", F.lead("landed_at").over(in_order))
        followed = followed.withColumn("silent", _longer(F.col("landed_at"), F.coalesce("next", clock), pause)).persist()
        silent = followed.filter("silent").withColumnRenamed("landed_at", "last_landed_at")
        outputs.write(silent.filter("NOT alerted").select("feed", "last_landed_at", clock.alias("raised_at")), "alerts", batch_id)
        outputs.write(silent.filter("next IS NOT NULL").select("feed", "last_landed_at", F.col("next").alias("resumed_at")), "resumed", batch_id)
        last = followed.filter("next IS NULL").select(
            "feed", F.col("landed_at").alias("last_landed_at"), (F.col("alerted") | F.col("silent")).alias("alerted"), clock.alias("clock"))
        outputs.write(last, "state", batch_id)
        followed.unpersist()

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    alerts, resumed = outputs.read("alerts", ALERT_SCHEMA), outputs.read("resumed", RESUMED_SCHEMA)
    return alerts.join(resumed, ["feed", "last_landed_at"], "left").select("feed", "last_landed_at", "resumed_at")


COUNT_SCHEMA = "file_name string, landed_at timestamp, text struct<a: bigint, b: bigint>, n bigint"
DELIVERY_SCHEMA = "file_name string, landed_at timestamp"
PAIR_SCHEMA = "file_name string, landed_at timestamp, original_landed_at timestamp"
CHANGE_SCHEMA = ("file_name string, landed_at timestamp, original_landed_at timestamp, lines_added bigint, lines_missing bigint, "
                 "batch bigint")


def redelivery_changes(stream: DataFrame, outputs: BatchOutputs) -> DataFrame:
    """For every redelivery, how many lines it has beyond the file's earliest delivery, and how many it lacks.

    Lines are counted by a 128-bit digest of their exact text. A batch compares
    all deliveries of the files that it touches, with the counts that earlier
    batches left, so neither a delivery that is cut between batches nor an
    original that arrives late changes the result; the latest comparison counts.

    Nearly every line differs, so counting them all would hold them all in memory:
    each line is written as a count of one, and only those of files that were
    delivered again are added up.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        text = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("text")
        outputs.write(batch.select("file_name", "landed_at", text, F.lit(1).cast("bigint").alias("n")), "line_counts", batch_id)
        here = outputs.spark.read.schema(COUNT_SCHEMA).parquet(outputs.batch_path("line_counts", batch_id))
        outputs.write(here.select("file_name", "landed_at").distinct(), "deliveries", batch_id)
        touched = outputs.spark.read.schema(DELIVERY_SCHEMA).parquet(outputs.batch_path("deliveries", batch_id)).select("file_name").distinct()
        deliveries = outputs.read("deliveries", DELIVERY_SCHEMA, before=batch_id + 1).join(touched, "file_name", "left_semi").distinct()
        original = F.min("landed_at").over(Window.partitionBy("file_name"))  # one row a delivery
        # written first, so that Spark knows how few they are and does not shuffle every line to join them
        outputs.write(deliveries.withColumn("original_landed_at", original).filter("landed_at > original_landed_at"), "pairs", batch_id)
        pairs = outputs.spark.read.schema(PAIR_SCHEMA).parquet(outputs.batch_path("pairs", batch_id))
        counts = outputs.read("line_counts", COUNT_SCHEMA, before=batch_id + 1).withColumnRenamed("landed_at", "counted_at")
        either = F.col("counted_at").isin(F.col("landed_at"), F.col("original_landed_at"))
        more = F.when(F.col("counted_at") == F.col("landed_at"), F.col("n")).otherwise(-F.col("n"))
        key = ["file_name", "landed_at", "original_landed_at"]
        texts = counts.join(pairs, "file_name").filter(either).groupBy(*key, "text").agg(F.sum(more).alias("more"))
        changes = texts.groupBy(*key).agg(
            F.sum(F.greatest("more", F.lit(0))).alias("lines_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("lines_missing"))
        outputs.write(changes.withColumn("batch", F.lit(batch_id).cast("bigint")), "changes", batch_id)

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    last = F.max_by(F.struct("original_landed_at", "lines_added", "lines_missing"), "batch").alias("last")
    return outputs.read("changes", CHANGE_SCHEMA).groupBy("file_name", "landed_at").agg(last).select("file_name", "landed_at", "last.*")
