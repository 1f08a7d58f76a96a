"""Reading the member tables and publishing new ones as snapshots.

Input tables are Parquet datasets named ``<name>.parquet`` in a data folder.
Every column a job uses is selected by name, so scans read only those columns.

Output tables are never rewritten in place: a load writes each table into a new
snapshot folder, checks it, and only then appends one row to a commit log. A
reader takes the newest committed snapshot, so a failed or stopped load leaves
the previous tables readable and never shows a mix of old and new layers.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORE_TABLES = ("person", "health_profile", "insurance_policy", "policy_charge")
LOOKUP_TABLES = ("dim_sex", "dim_smoker", "dim_region")
WAREHOUSE_TABLES = ("dim_date", "dim_sex", "dim_smoker", "dim_region", "dim_person", "fact_insurance_charge")


# Declared schemas of the member tables: a job never infers them from files.
TABLE_SCHEMAS = {
    "intake_lines": "line_id bigint, feed string, file_name string, line_no int, line string, landed_at timestamp",
    "person": "person_id bigint, age tinyint, sex string, region string, children tinyint, stg_row_id bigint, "
              "created_at timestamp",
    "health_profile": "person_id bigint, bmi decimal(5,2), smoker string, updated_at timestamp",
    "insurance_policy": "policy_id bigint, person_id bigint, policy_number string, policy_start_dt date, "
                        "policy_status string, created_at timestamp",
    "policy_charge": "policy_id bigint, annual_charge decimal(12,2), currency_code string",
    "dim_person": "person_key bigint, person_id bigint, age tinyint, children tinyint, sex_key bigint, "
                  "smoker_key bigint, region_key bigint, created_utc timestamp",
    "dim_sex": "sex_key bigint, sex string",
    "dim_smoker": "smoker_key bigint, smoker string",
    "dim_region": "region_key bigint, region string",
    "dim_date": "date_key int, date date, year smallint, quarter tinyint, month tinyint, month_name string, "
                "day tinyint, day_of_week tinyint, day_name string, is_weekend boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A table of the data folder with its declared schema, restricted to ``columns`` when given."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name`` without rows, known as empty before any job runs, so that Spark drops the joins with it."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


class SnapshotStore:
    """Tables kept as immutable snapshots under ``root``.

    ``root/<snapshot>/<table>/`` holds a table; ``root/_commits/`` is an
    append-only Parquet log with one row per published snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def path(self, snapshot: str, table: str) -> str:
        return f"{self.root}/{snapshot}/{table}"

    def is_complete(self, snapshot: str, table: str) -> bool:
        """True when the table's write job finished (its ``_SUCCESS`` marker exists)."""
        return path_exists(self.spark, self.path(snapshot, table) + "/_SUCCESS")

    def write(self, df: DataFrame, snapshot: str, table: str, reuse_complete: bool = False) -> DataFrame:
        """Write ``df`` as ``table`` of ``snapshot`` and return the written table.

        With ``reuse_complete`` a table that an earlier, interrupted attempt
        already finished is kept as is; an unfinished one is written again.
        """
        target = self.path(snapshot, table)
        if not (reuse_complete and self.is_complete(snapshot, table)):
            df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def read(self, table: str, snapshot: str | None = None) -> DataFrame:
        snap = snapshot or self.current()
        if snap is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        return self.spark.read.parquet(self.path(snap, table))

    def publish(self, snapshot: str, tables: Iterable[str], published_at: _dt.datetime | None = None) -> None:
        """Make ``snapshot`` the current one by appending it to the commit log."""
        when = published_at or _dt.datetime.now(_dt.timezone.utc)
        row = [(snapshot, ",".join(tables), when)]
        log = self.spark.createDataFrame(row, "snapshot string, tables string, published_at timestamp")
        log.coalesce(1).write.mode("append").parquet(self.commits_path)

    def commits(self) -> DataFrame:
        return self.spark.read.parquet(self.commits_path)

    def current(self) -> str | None:
        """The snapshot published last, or None; a run that was resumed late counts from its publication."""
        if not path_exists(self.spark, self.commits_path):
            return None
        row = self.commits().agg(F.max(F.struct("published_at", "snapshot")).alias("last")).first()
        return row["last"]["snapshot"] if row and row["last"] else None

    def is_published(self, snapshot: str) -> bool:
        if not path_exists(self.spark, self.commits_path):
            return False
        return self.commits().filter(F.col("snapshot") == snapshot).limit(1).count() > 0
