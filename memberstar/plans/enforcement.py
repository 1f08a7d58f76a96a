"""Core tables of unknown quality to tables that meet every declared constraint.

Each row is kept as it is or quarantined with the first reason that applies.
Tables are taken parents first, so a row whose parent was quarantined goes too.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberstar.operators.constraints import CORE_WIDTHS, REQUIRED_COLUMNS, domain_rules
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import SnapshotStore

# Table, its parent table, the column naming the parent, and the column whose values may not repeat.
LAYERS = (
    ("person", None, None, "stg_row_id"),
    ("health_profile", "person", "person_id", None),
    ("insurance_policy", "person", "person_id", "policy_number"),
    ("policy_charge", "insurance_policy", "policy_id", None),
)


def row_reason(table: str) -> Column:
    """What is wrong with a row by itself: a missing value, a text too long or a broken rule; NULL when nothing is."""
    missing = [F.col(c).isNull() for c in REQUIRED_COLUMNS[table][1]]
    long = [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in CORE_WIDTHS[table].items()]
    broken = [~F.coalesce(rule, F.lit(True)) for _, rule in domain_rules()[table][1]]
    return (
        F.when(reduce(or_, missing), "missing value")
        .when(reduce(or_, long), "too long")
        .when(reduce(or_, broken), "check failed")
    )


def _without_parent(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Mark the rows that name no kept row of ``parent``."""
    kept = write_scratch(parent.filter("reason IS NULL").select(F.col(column).alias("_parent")).distinct(), "kept-parents")
    joined = rows.join(kept, rows[column] == kept["_parent"], "left")
    return joined.withColumn("reason", F.coalesce("reason", F.when(F.col("_parent").isNull(), "no parent"))).drop("_parent")


def _repeated(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Mark the rows whose value of ``column`` a sound row with a smaller key has too."""
    sound = rows.filter(F.col("reason").isNull() & F.col(column).isNotNull()).select(key, column)
    shared = sound.groupBy(column).agg(F.min(key).alias("_first"), F.max(key).alias("_last")).filter("_first < _last")
    shared = write_scratch(shared, "shared-values")  # so that the join can split a value that very many rows have
    later = sound.join(shared, column).filter(F.col(key) > F.col("_first"))
    later = write_scratch(later.select(F.col(key).alias("_key"), F.col(column).alias("_value")), "repeated-values").distinct()
    joined = rows.join(later, (rows[key] == later["_key"]) & (rows[column] == later["_value"]), "left")
    return joined.withColumn("reason", F.coalesce("reason", F.when(F.col("_key").isNotNull(), "repeated value"))).drop("_key", "_value")


def quarantine_reasons(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four core tables with a ``reason`` column, NULL for rows that meet every constraint."""
    marked: dict[str, DataFrame] = {}
    for table, parent, reference, unique in LAYERS:
        rows = tables[table].withColumn("reason", row_reason(table))
        if parent:
            rows = _without_parent(rows, marked[parent], reference)
        if unique:
            rows = _repeated(rows, REQUIRED_COLUMNS[table][0], unique)
        marked[table] = write_scratch(rows, f"{table}-reasons")
    return marked


def enforce_schema(tables: dict[str, DataFrame], store: SnapshotStore, snapshot: str) -> DataFrame:
    """Publish the kept rows, and the quarantined ones as ``<table>_quarantine``; (table_name, key_value, reason) of the latter.

    The previous snapshot stays current until every table is written.
    """
    written, found = [], []
    for table, rows in quarantine_reasons(tables).items():
        store.write(rows.filter("reason IS NULL").drop("reason"), snapshot, table)
        refused = store.write(rows.filter("reason IS NOT NULL"), snapshot, f"{table}_quarantine")
        written += [table, f"{table}_quarantine"]
        key = F.col(REQUIRED_COLUMNS[table][0]).cast("bigint").alias("key_value")
        found.append(refused.select(F.lit(table).alias("table_name"), key, "reason"))
    store.publish(snapshot, written)
    return reduce(DataFrame.unionByName, found)
