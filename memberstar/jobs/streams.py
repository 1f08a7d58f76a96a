"""Streaming jobs: intake monitoring, continuous validation and the live person dimension.

Each job reads its input table as a Structured Streaming source, processes
everything available in micro-batches (``availableNow``), and returns the final
result table its sink holds. A stream keeps its progress and its tables in one
folder per input, so a job that is called again, after a stop too, goes on where
it was and processes only files that have arrived since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from memberstar.plans import warehouse as wh
from memberstar.session import new_run_id, output_root, run_timestamp
from memberstar.sources.tables import LOOKUP_TABLES, SnapshotStore, table_path
from memberstar.streaming import intake, persons, senders
from memberstar.streaming.batches import BatchOutputs


def stream_outputs(spark: SparkSession, name: str, source: str) -> BatchOutputs:
    """Where the stream ``name`` over ``source`` keeps its progress and tables; the same folder on every call."""
    return BatchOutputs(spark, f"{output_root(spark)}/streams/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def stream_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and lines per feed and landing day, counted continuously."""
    source = table_path(data_dir, "intake_lines")
    return intake.landing_counts(intake.read_landed_stream(spark, source), stream_outputs(spark, "landing_counts", source))


def stream_reject_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged and rejected rows per feed and landing hour, counted as files arrive."""
    source = table_path(data_dir, "intake_lines")
    return intake.reject_counts_by_hour(
        intake.read_landed_stream(spark, source), stream_outputs(spark, "reject_counts", source))


def stream_intake_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing files continuously into the reject log and core tables; every staged line's reason."""
    source = table_path(data_dir, "intake_lines")
    return intake.intake_to_core(
        intake.read_landed_stream(spark, source), stream_outputs(spark, "intake_to_core", source), run_timestamp())


def stream_merge_dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert persons into the person dimension as they arrive.

    The lookups are extended once, before the stream starts, from those that the
    previous call left, so their keys stay the same.
    """
    source = table_path(data_dir, "person")
    outputs = stream_outputs(spark, "merge_dim_person", source)
    t = wh.read_inputs(spark, data_dir)
    store = SnapshotStore(spark, outputs.root + "/lookups")
    given = {name: store.read(name) for name in LOOKUP_TABLES} if store.current() else {}
    snapshot = new_run_id()
    lookups = [store.write(df, snapshot, name) for name, df in wh.extended_lookups(t | given).items()]
    store.publish(snapshot, LOOKUP_TABLES)
    return persons.merge_person_stream(
        persons.read_person_stream(spark, source), outputs, t["dim_person"], t["health_profile"], *lookups, run_timestamp())


def stream_silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders that delivered nothing for more than 14 days, and when they resumed.

    What has landed since the last call is one batch, so that batches follow landing order.
    """
    source = table_path(data_dir, "intake_lines")
    return senders.silent_senders(intake.read_landed_stream(spark, source, None), stream_outputs(spark, "silent_senders", source))


def stream_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added and missing in every redelivery, against the file's earliest delivery."""
    source = table_path(data_dir, "intake_lines")
    return senders.redelivery_changes(intake.read_landed_stream(spark, source), stream_outputs(spark, "redelivery_changes", source))
