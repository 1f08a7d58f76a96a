"""Versions of persons, so that a merge hides nothing.

Where the person dimension overwrites attributes, its history closes the version
that was in force and opens the next one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.operators.dimensions import PERSON_DIM_ATTRIBUTES

HISTORY_COLUMNS = ("person_id", "version_no", *PERSON_DIM_ATTRIBUTES, "valid_from", "valid_to")


def first_versions(dim_person: DataFrame) -> DataFrame:
    """A history in which each row of the dimension is its person's only version, in force since it was created."""
    return dim_person.select(
        "person_id", F.lit(1).alias("version_no"), *PERSON_DIM_ATTRIBUTES,
        F.col("created_utc").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))


def merge_history(history: DataFrame, source: DataFrame, merged_at: _dt.datetime) -> DataFrame:
    """``history`` after ``source`` (unique person_id, attributes) has been merged at ``merged_at``.

    A person whose attributes differ, a change to NULL included, gets a new
    version from then on; a new person gets a first one. Equal attributes change
    nothing, so merging the same source again does not either.
    """
    at = F.lit(merged_at).cast("timestamp")
    given = source.select("person_id", F.lit(True).alias("_given"), *[F.col(a).alias(f"_{a}") for a in PERSON_DIM_ATTRIBUTES])
    both = history.filter("valid_to IS NULL").join(given, "person_id", "full_outer")
    differs = F.lit(False)
    for a in PERSON_DIM_ATTRIBUTES:
        differs = differs | ~F.equal_null(a, F.col(f"_{a}"))
    known, given_now = F.col("version_no").isNotNull(), F.col("_given").isNotNull()
    replaced = known & given_now & differs
    kept = F.struct("version_no", *PERSON_DIM_ATTRIBUTES, "valid_from", F.when(replaced, at).alias("valid_to"))
    opened = F.struct(
        (F.coalesce("version_no", F.lit(0)) + 1).alias("version_no"), *[F.col(f"_{a}").alias(a) for a in PERSON_DIM_ATTRIBUTES],
        at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    versions = F.array_compact(F.array(F.when(known, kept), F.when(replaced | ~known, opened)))
    closed = history.filter("valid_to IS NOT NULL").select(*HISTORY_COLUMNS)
    return closed.unionByName(both.select("person_id", F.inline(versions)).select(*HISTORY_COLUMNS))
