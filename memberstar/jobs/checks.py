"""Integrity checks of the core and warehouse tables, and the cascading delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.operators import constraints
from memberstar.plans.enforcement import enforce_schema
from memberstar.session import new_run_id, output_root
from memberstar.sources.tables import CORE_TABLES, SnapshotStore, read_table

WAREHOUSE_CHECKED = ("dim_person", "dim_sex", "dim_smoker", "dim_region", "dim_date")
# Persons deleted by the cascading delete job: every person older than this.
CASCADE_AGE_LIMIT = 120


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required columns of the core tables."""
    return constraints.core_null_violations(_tables(spark, data_dir, CORE_TABLES))


def check_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rows breaking a range or domain check."""
    return constraints.core_rule_violations(_tables(spark, data_dir, CORE_TABLES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in key and unique columns of the core and warehouse tables."""
    return constraints.all_duplicate_values(_tables(spark, data_dir, CORE_TABLES + WAREHOUSE_CHECKED))


def check_unique_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging row ids held by more than one person (NULLs never count)."""
    return constraints.repeated_where_present(read_table(spark, data_dir, "person", ["stg_row_id"]), "stg_row_id")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    names = CORE_TABLES + ("dim_person", "dim_sex", "dim_smoker", "dim_region")
    return constraints.all_orphans(_tables(spark, data_dir, names))


def constraint_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per check across all integrity rules; empty means publishable."""
    return constraints.violation_counts(_tables(spark, data_dir, CORE_TABLES + WAREHOUSE_CHECKED))


def cascade_delete_persons(spark: SparkSession, data_dir: str, age_above: int = CASCADE_AGE_LIMIT) -> DataFrame:
    """Delete persons older than ``age_above`` with their profiles, policies and charges.

    The four remaining tables are written as a new snapshot; the result counts
    the deleted rows per table.
    """
    tables = _tables(spark, data_dir, CORE_TABLES)
    doomed = tables["person"].filter(F.col("age") > age_above).select("person_id")
    remaining = constraints.cascade_delete(tables, doomed)
    store = SnapshotStore(spark, f"{output_root(spark)}/core-after-delete")
    snap = new_run_id()
    written = {name: store.write(df, snap, name) for name, df in remaining.items()}
    store.publish(snap, CORE_TABLES)
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("_before"))
        .select(F.lit(n).alias("table_name"),
                (F.col("_before") - written[n].agg(F.count(F.lit(1))).scalar()).cast("bigint").alias("rows_deleted"))
        for n in CORE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_core_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the core tables with only the rows that meet every constraint; the quarantined rows with their reasons."""
    store = SnapshotStore(spark, f"{output_root(spark)}/core-enforced")
    return enforce_schema(_tables(spark, data_dir, CORE_TABLES), store, new_run_id())
