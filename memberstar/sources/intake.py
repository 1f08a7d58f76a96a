"""Landed member files: the seven-field layout, deliveries and the staging selection.

A landed line is one row of ``intake_lines`` (line_id, feed, file_name, line_no,
line, landed_at). A *delivery* is one (file_name, landed_at) pair; a file that
was delivered again keeps only its earliest delivery for staging. Line 1 of a
file is skipped by position, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberstar.session import checkpoint_dir

# The delimited layout of a member line, in field order.
INTAKE_FIELDS = ("age", "sex", "bmi", "children", "smoker", "region", "charges")
# The exact header line a well-formed file starts with.
HEADER_LINE = "age,sex,bmi,children,smoker,region,charges"

INTAKE_COLUMNS = ("line_id", "feed", "file_name", "line_no", "line", "landed_at")


def field_columns(line: str | Column = "line") -> list[Column]:
    """Split at commas without quoting: pieces 1-6 and everything after the sixth comma.

    A missing or empty piece is NULL; text is otherwise kept exactly.
    """
    src = F.col(line) if isinstance(line, str) else line
    parts = F.split(src, ",", len(INTAKE_FIELDS))
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(INTAKE_FIELDS)]


def split_fields(lines: DataFrame) -> DataFrame:
    """One row per landed line with its seven raw fields."""
    return lines.select("line_id", *field_columns("line"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the earliest delivery of each file.

    A partial aggregate: each task emits at most one row per file it saw, so a
    file holding a large share of the lines does not concentrate them in one task.
    """
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


# Largest earliest-delivery table (estimated bytes of file names and times) that staging broadcasts.
FILE_TABLE_BROADCAST_BYTES = 256 * 1024 * 1024
# Estimated bytes per file row besides the name: the timestamp and hash-table overhead.
_FILE_ROW_OVERHEAD = 48


def staged_lines(lines: DataFrame, broadcast_bytes: int = FILE_TABLE_BROADCAST_BYTES) -> DataFrame:
    """Lines that staging keeps: earliest delivery of each file, line 1 skipped.

    The earliest deliveries hold one row per file. They are checkpointed and
    measured; when their estimated size is within ``broadcast_bytes`` they are
    broadcast, so the lines are not shuffled for this filter (the staging sort
    shuffles them once anyway). A larger file table is joined by shuffle.
    """
    checkpoint_dir(lines.sparkSession)
    body = lines.filter(F.col("line_no") != 1)
    firsts = first_deliveries(lines).checkpoint(eager=True)
    size = firsts.agg(F.sum(F.octet_length("file_name") + F.lit(_FILE_ROW_OVERHEAD))).first()[0] or 0
    if size <= broadcast_bytes:
        firsts = F.broadcast(firsts)
    return body.join(firsts, ["file_name", "landed_at"], "left_semi")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour) * hour)


def path_date(file_name: str | Column = "file_name") -> Column:
    """The yyyy/mm/dd date folder in a delivery path, NULL when the path has none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    found = F.regexp_extract(c, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "yyyy/MM/dd")


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivery: size, header state, whether staging uses it, lateness.

    The lines are read once: the per-delivery aggregate also gives each file's
    earliest delivery, by a window over its deliveries.

    The header test removes one trailing CR and compares case-sensitively, so a
    byte-order mark or upper-cased header counts as missing.
    """
    header = F.col("line").isin(HEADER_LINE, HEADER_LINE + "\r")
    # The least of several texts needs its rows sorted, so the lines are first counted by feed too, in hash tables.
    per_feed = lines.groupBy("file_name", "landed_at", "feed").agg(
        F.count(F.lit(1)).alias("_lines"), F.max(F.when(F.col("line_no") == 1, header)).alias("_header"))
    per_delivery = per_feed.groupBy("file_name", "landed_at").agg(
        F.min("feed").alias("feed"),
        F.sum("_lines").alias("line_count"),
        F.coalesce(F.max("_header"), F.lit(False)).alias("header_ok"),
    )
    # one row per delivery here, so the window by file is small whatever a file's size
    first_landed = F.min("landed_at").over(Window.partitionBy("file_name"))
    return (
        per_delivery.withColumn("staged", F.col("landed_at") == first_landed)
        .withColumn("file_date", path_date("file_name"))
        .withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("file_date")))
        .select("file_name", "landed_at", "feed", "line_count", "header_ok", "staged", "file_date", "days_late")
    )
