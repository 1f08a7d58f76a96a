"""Jobs that build the normalized core tables from landed member files.

Single-table jobs write their table as a new published snapshot and return
it; ``load_core_tables`` writes all of them together, checks them and reports
the load totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberstar.jobs.staging import landed_lines
from memberstar.operators import normalize
from memberstar.plans.core_load import CORE_METRICS, build_core_tables, counts, load_core
from memberstar.session import new_run_id, output_root, run_timestamp
from memberstar.sources.tables import SnapshotStore, read_table


def _store(spark: SparkSession, area: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output_root(spark)}/{area}")


def _write_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    core = build_core_tables(landed_lines(spark, data_dir), run_timestamp())
    store = _store(spark, table)
    snap = new_run_id()
    out = store.write(core.tables[table], snap, table)
    store.publish(snap, [table])
    return out


def load_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one person per valid staged row, with dense person ids and lineage."""
    return _write_one(spark, data_dir, "person")


def lineage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging row id to generated person id."""
    core = build_core_tables(landed_lines(spark, data_dir), run_timestamp())
    return normalize.lineage_map(core.tables["person"])


def load_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each new person's BMI and smoker status."""
    return _write_one(spark, data_dir, "health_profile")


def synthetic_policy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy number and start date the load derives from each person id."""
    return normalize.synthetic_policy_fields(read_table(spark, data_dir, "person", ["person_id"]))


def load_insurance_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one active synthetic policy per new person."""
    return _write_one(spark, data_dir, "insurance_policy")


def load_policy_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged annual charge of each new policy in the default currency."""
    return _write_one(spark, data_dir, "policy_charge")


def load_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and normalize the landed files; publish the core tables and reject log; report totals."""
    store = _store(spark, "core")
    written = load_core(landed_lines(spark, data_dir), store, new_run_id(), run_timestamp())
    return counts(written, CORE_METRICS)
