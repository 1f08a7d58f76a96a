"""Keep the person dimension current while persons arrive as a stream.

Health profiles and the extended lookups are fixed inputs. The dimension is the
given table plus a log of changes: each micro-batch reads the current version
of only the persons it carries (a semi-join on their ids), Type-1 merges them,
and writes just those rows into its own batch folder. The current dimension is
the latest version of each person over the given table and the log. A batch
never rewrites the whole dimension, and a replayed batch replaces its own
folder, so restarts resume from the last committed batch without merging
anything twice. Every hundredth batch also writes the newest version of all
logged persons, and later batches read the log from there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.operators import dimensions
from memberstar.plans.warehouse import require_unique_source
from memberstar.sources.tables import TABLE_SCHEMAS
from memberstar.streaming.batches import COMPACT_EVERY, BatchOutputs, stream_path
from memberstar.streaming.intake import MAX_FILES_PER_BATCH, run_until_drained

_VERSION = "_version"
_MARKS = "key_marks"
_LOG, _WHOLE_LOG = "dim_person", "dim_person_all"
_LOG_SCHEMA = TABLE_SCHEMAS["dim_person"] + ", _version bigint"


def read_person_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS["person"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _versions(initial: DataFrame, outputs: BatchOutputs, before: int | None) -> DataFrame:
    """Every stored version of every person: the given rows (version -1) and the logged batches."""
    columns = dimensions.PERSON_DIM_COLUMNS
    log = outputs.read_compacted(_LOG, _WHOLE_LOG, _LOG_SCHEMA, before)
    return initial.select(*columns, F.lit(-1).cast("bigint").alias(_VERSION)).unionByName(log.select(*columns, _VERSION))


def latest(versions: DataFrame) -> DataFrame:
    """The newest version of each person (a partial aggregate: one row per person per task)."""
    columns = [c for c in dimensions.PERSON_DIM_COLUMNS if c != "person_id"]
    newest = versions.groupBy("person_id").agg(F.max_by(F.struct(*columns), F.col(_VERSION)).alias("_row"))
    return newest.select("person_id", *[F.col(f"_row.{c}").alias(c) for c in columns]).select(
        *dimensions.PERSON_DIM_COLUMNS)


def _top_key(initial: DataFrame, outputs: BatchOutputs, batch_id: int) -> int:
    """The largest person key before ``batch_id``.

    Every batch records the largest key after it as a one-row output, so a
    batch reads the last of these marks instead of scanning the dimension and the
    whole log; only the first batch takes the maximum of the given table.
    """
    mark = outputs.newest(_MARKS, batch_id)
    if mark is not None:
        return outputs.spark.read.schema("top_key bigint").parquet(mark).first()[0] or 0
    return initial.agg(F.max("person_key")).first()[0] or 0


def merge_person_stream(stream: DataFrame, outputs: BatchOutputs, initial: DataFrame, health_profile: DataFrame,
                        dim_sex: DataFrame, dim_smoker: DataFrame, dim_region: DataFrame,
                        run_ts: _dt.datetime, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Upsert arriving persons into ``initial``; returns the dimension after the last batch.

    A batch that holds a person more than once stops the stream before it writes anything.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        attrs = dimensions.person_attributes(batch, health_profile)
        source = dimensions.merge_source(attrs, dim_sex, dim_smoker, dim_region).persist()
        require_unique_source(source)
        versions = _versions(initial, outputs, batch_id)
        touched = latest(versions.join(source.select("person_id"), "person_id", "left_semi"))
        top = _top_key(initial, outputs, batch_id)
        merged = dimensions.merge_type1(touched, source, run_ts, first_key=top + 1)
        outputs.write(merged.withColumn(_VERSION, F.lit(batch_id).cast("bigint")), _LOG, batch_id)
        written = outputs.spark.read.parquet(outputs.batch_path(_LOG, batch_id))
        outputs.write(written.agg(F.greatest(F.max("person_key"), F.lit(top)).alias("top_key")), _MARKS, batch_id)
        if (batch_id + 1) % compact_every == 0:
            log = outputs.read_compacted(_LOG, _WHOLE_LOG, _LOG_SCHEMA, batch_id).unionByName(written)
            outputs.write(latest(log).withColumn(_VERSION, F.lit(batch_id).cast("bigint")), _WHOLE_LOG, batch_id)
        source.unpersist()

    run_until_drained(stream, per_batch, outputs.root + "/_checkpoint")
    return latest(_versions(initial, outputs, None))
