"""Landed lines to the normalized core tables and the reject log, published together.

The load stages and keys the rows once, projects the four core tables and the
reject log from that one keyed copy, writes them into a new snapshot, checks
keys, domains and foreign keys of what was written, and only then appends the
snapshot to the commit log. A failed check or a stop leaves the previous
snapshot as the current one.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.operators import constraints, normalize
from memberstar.plans.staging import StagedRows, stage_rows
from memberstar.sources.intake import INTAKE_FIELDS
from memberstar.sources.tables import SnapshotStore

CORE_LOAD_TABLES = ("insurance_raw", "insurance_rejects", "person", "health_profile", "insurance_policy", "policy_charge")
CORE_METRICS = (
    ("rows_loaded", "insurance_raw"),
    ("rejected_rows", "insurance_rejects"),
    ("oltp_persons", "person"),
    ("oltp_profiles", "health_profile"),
    ("oltp_policies", "insurance_policy"),
    ("oltp_charges", "policy_charge"),
)


class LoadCheckError(RuntimeError):
    """Raised when the tables of a load break an integrity rule; nothing is published."""


class RunStopped(RuntimeError):
    """Raised when a load is asked to stop after writing a given table (used to exercise restarts)."""


@dataclass
class CoreTables:
    staged: StagedRows
    tables: dict[str, DataFrame]


def build_core_tables(lines: DataFrame, run_ts: _dt.datetime, first_row_id: int = 1, first_person_id: int = 1,
                      first_reject_id: int = 1, first_policy_id: int = 1) -> CoreTables:
    """Every table of a core load, lazily, from one staged and keyed copy of the lines."""
    staged = stage_rows(lines, first_row_id, first_person_id, first_reject_id)
    valid = staged.valid
    ts = F.lit(run_ts).cast("timestamp")
    tables = {
        "insurance_raw": staged.rows.select("row_id", "file_name", "line_no", *INTAKE_FIELDS),
        "insurance_rejects": staged.rejects.select("reject_id", "row_id", "reject_reason", ts.alias("rejected_at")),
        "person": normalize.person_rows(valid, run_ts),
        "health_profile": normalize.health_profile_rows(valid, run_ts),
        "insurance_policy": normalize.policy_rows(valid, run_ts, first_person_id, first_policy_id),
        "policy_charge": normalize.charge_rows(valid, first_person_id, first_policy_id),
    }
    return CoreTables(staged=staged, tables=tables)


def check_core(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadCheckError` when the core tables break a key, domain, width or foreign-key rule."""
    core = {k: tables[k] for k in ("person", "health_profile", "insurance_policy", "policy_charge")}
    if not constraints.core_rules_hold(core, constraints.CORE_WIDTHS):
        failed = constraints.violation_counts(core, constraints.CORE_WIDTHS).collect()
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        raise LoadCheckError(f"core load breaks integrity rules: {detail}")


def counts(written: dict[str, DataFrame], metrics=CORE_METRICS) -> DataFrame:
    """One row per metric with the row count of its table."""
    parts = [written[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(m).alias("metric"), "rows") for m, t in metrics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_core(core: CoreTables, store: SnapshotStore, snapshot: str, reuse_complete: bool = False) -> dict[str, DataFrame]:
    """Write every core-load table into ``snapshot`` and return the written tables."""
    return {name: store.write(df, snapshot, name, reuse_complete) for name, df in core.tables.items()}


def load_core(lines: DataFrame, store: SnapshotStore, snapshot: str, run_ts: _dt.datetime,
              reuse_complete: bool = False, publish: bool = True) -> dict[str, DataFrame]:
    """Stage, validate, normalize, write, check and (optionally) publish one core load."""
    written = write_core(build_core_tables(lines, run_ts), store, snapshot, reuse_complete)
    check_core(written)
    if publish:
        store.publish(snapshot, CORE_LOAD_TABLES)
    return written
