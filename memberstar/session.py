"""Session settings and the shared working folder.

Jobs read every setting from the session they are given. The only thing a job
may add is a checkpoint folder, and only when the session has none and runs in
local mode (tests, laptops); on a cluster the folder must be configured, because
it has to be shared storage that outlives any single executor.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "memberstar.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "memberstar") -> SparkSession:
    """A session with the settings the jobs are written for: UTC, ANSI, AQE."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is made and
    registered so ``DataFrame.checkpoint`` works; on a cluster an unset folder is
    an error rather than a silent fall back to machine-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="memberstar-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``memberstar.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The folder as configured: Spark's own checkpoint folder below it is a new one for every application.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/memberstar-tables"


def new_run_id() -> str:
    """Sortable, unique id of one load run."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_timestamp() -> _dt.datetime:
    """The one audit time of a run, in UTC, to whole microseconds."""
    return _dt.datetime.now(_dt.timezone.utc)
