"""Loads that append newly landed files to existing core tables.

Each load stages, types and validates only its own files and continues every
id sequence (staging rows, persons, rejects, policies) after the largest id
already loaded, instead of reloading everything. A load's rows go into their
own folder under each table, and the load is published by one commit-log row;
readers read the folders of published loads only, so a failed load adds
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.plans.core_load import build_core_tables, check_core
from memberstar.sources.intake import first_deliveries
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import path_exists

# Id column of each appended table whose sequence continues across loads.
CORE_SEQUENCES = {
    "insurance_raw": "row_id",
    "insurance_rejects": "reject_id",
    "person": "person_id",
    "insurance_policy": "policy_id",
}
WAREHOUSE_SEQUENCES = {"dim_person": "person_key", "fact_insurance_charge": "fact_id"}
SEQUENCES = CORE_SEQUENCES | WAREHOUSE_SEQUENCES
COMMIT_SCHEMA = "load string, published_at timestamp, " + ", ".join(f"{c} bigint" for c in SEQUENCES.values())


class AppendStore:
    """Tables as a list of published loads: ``root/<table>/load=<id>/`` plus ``root/_commits``.

    Each commit row also records the largest id of every sequence after that
    load, so the next load finds where to continue from the small commit log
    instead of scanning the tables. Loads without a warehouse leave its keys null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, before: str | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self._commits()):
            return None
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits())
        return log if before is None else log.filter(F.col("load") < before)

    def loads(self, before: str | None = None) -> list[str]:
        """Published load ids in order (only those sorting below ``before`` when given)."""
        log = self.commits(before)
        if log is None:
            return []
        return sorted({r["load"] for r in log.select("load").collect()})

    def read(self, table: str, before: str | None = None) -> DataFrame | None:
        """The rows of the published loads of ``table``; None before the first load."""
        paths = [f"{self.root}/{table}/load={load}" for load in self.loads(before)]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, load: str, table: str) -> DataFrame:
        path = f"{self.root}/{table}/load={load}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, load: str, high_marks: dict[str, int]) -> None:
        """Commit ``load`` with the sequences' largest ids after it; committing it again changes nothing."""
        if load in self.loads():
            return
        row = (load, _dt.datetime.now(_dt.timezone.utc), *[high_marks.get(c) for c in SEQUENCES.values()])
        log = self.spark.createDataFrame([row], COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self._commits())


def files_landed(lines: DataFrame, before: _dt.datetime | None = None, since: _dt.datetime | None = None) -> DataFrame:
    """Lines of the files whose earliest delivery landed in [since, before)."""
    first = first_deliveries(lines)
    if before is not None:
        first = first.filter(F.col("landed_at") < F.lit(before).cast("timestamp"))
    if since is not None:
        first = first.filter(F.col("landed_at") >= F.lit(since).cast("timestamp"))
    # written first, so that the join can split a file that holds very many lines
    return lines.join(write_scratch(first.select("file_name"), "files-landed"), "file_name", "left_semi")


def next_ids(store: AppendStore, before: str | None = None) -> dict[str, int]:
    """1 + the largest id of each sequence over the published loads before ``before`` (1 when empty)."""
    log = store.commits(before)
    tops = log.agg(*[F.max(c).alias(c) for c in SEQUENCES.values()]).first() if log is not None else None
    return {table: ((tops[col] if tops is not None else None) or 0) + 1 for table, col in SEQUENCES.items()}


def write_core_load(lines: DataFrame, store: AppendStore, load: str, run_ts: _dt.datetime) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Stage ``lines`` after the rows already in ``store`` and write the load's core tables, checked but not published.

    Also returns the largest id of each sequence, which publishing records. New
    ids start after the largest published ones, so keys stay unique across loads
    by construction; the checks run on the new load's rows.
    """
    nxt = next_ids(store, before=load)
    core = build_core_tables(
        lines, run_ts,
        first_row_id=nxt["insurance_raw"], first_person_id=nxt["person"],
        first_reject_id=nxt["insurance_rejects"], first_policy_id=nxt["insurance_policy"],
    )
    written = {t: store.write(df, load, t) for t, df in core.tables.items()}
    check_core(written)
    return written, {col: nxt[t] - 1 + written[t].count() for t, col in CORE_SEQUENCES.items()}


def append_load(lines: DataFrame, store: AppendStore, load: str, run_ts: _dt.datetime) -> None:
    """Stage, load and publish ``lines`` after the rows already in ``store``.

    A load that is published already is left as it is, so a replay changes no
    file that readers may have open.
    """
    if load not in store.loads():
        store.publish(load, write_core_load(lines, store, load, run_ts)[1])
