"""Staging: landed lines to numbered, typed and labelled member rows.

One pass keeps the earliest delivery of each file and drops line 1. The lines
are range-sorted by (file_name, line_no, line_id); after the sort, spread over
all tasks, their seven fields are split, typed and validated, and the rows are
written once. From that single sorted copy every staged row gets its ``row_id``,
every valid row its ``person_id`` and every rejected row its ``reject_id``, each
dense and in row order, with no further shuffle of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.operators.keys import number_rows, sorted_checkpoint
from memberstar.operators.validate import TYPED_COLUMNS, typed_columns, validate
from memberstar.sources.intake import INTAKE_FIELDS, field_columns, staged_lines

STAGING_ORDER = ("file_name", "line_no", "line_id")
RAW_COLUMNS = ("row_id", *INTAKE_FIELDS)


@dataclass
class StagedRows:
    """Staged rows of one load, keyed three ways from one sorted checkpoint."""

    rows: DataFrame
    valid: DataFrame
    rejects: DataFrame

    def typed(self) -> DataFrame:
        return self.rows.select("row_id", *TYPED_COLUMNS)

    def raw(self) -> DataFrame:
        return self.rows.select(*RAW_COLUMNS)


def with_fields(rows: DataFrame) -> DataFrame:
    """Landed lines with their seven raw fields in place of the text."""
    return rows.select("line_id", "feed", "file_name", "line_no", "landed_at", *field_columns("line"))


def split_staged(lines: DataFrame) -> DataFrame:
    """Staged lines with their seven raw fields."""
    return with_fields(staged_lines(lines))


def type_and_label(rows: DataFrame) -> DataFrame:
    """Add the typed fields and the reject reason to rows holding the raw fields."""
    return validate(rows.select("*", *typed_columns()))


def label_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with raw fields, typed fields and the reject reason (not yet numbered)."""
    return type_and_label(split_staged(lines))


def stage_rows(lines: DataFrame, first_row_id: int = 1, first_person_id: int = 1, first_reject_id: int = 1) -> StagedRows:
    """Stage, type, label and number the landed ``lines``.

    The ``first_*`` arguments continue existing sequences (an appending load);
    a full reload starts every sequence at 1.
    """
    reason = F.col("reject_reason")
    counters = {"row_id": None, "person_id": reason.isNull(), "reject_id": reason.isNotNull()}
    ck = sorted_checkpoint(
        staged_lines(lines).select("line_id", "feed", "file_name", "line_no", "landed_at", "line"), STAGING_ORDER,
        after_sort=lambda rows: type_and_label(with_fields(rows)), counters=counters,
    )
    keyed = number_rows(ck, counters, {"row_id": first_row_id, "person_id": first_person_id, "reject_id": first_reject_id})
    return StagedRows(rows=keyed["row_id"], valid=keyed["person_id"], rejects=keyed["reject_id"])
