"""Warehouse loads: a rerun on their own output changes nothing; a failed load publishes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from memberstar.jobs.staging import landed_lines
from memberstar.plans import warehouse as wh
from memberstar.plans.append_load import AppendStore, append_load
from memberstar.plans.core_load import LoadCheckError
from memberstar.session import new_run_id, run_timestamp
from memberstar.sources.tables import SnapshotStore

DIMS = ("dim_date", "dim_sex", "dim_smoker", "dim_region", "dim_person")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_second_load_changes_no_dimension_row(spark, sf001):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    t = wh.read_inputs(spark, sf001)
    first = wh.load_warehouse(t, store, new_run_id(), run_timestamp())
    again_inputs = dict(t)
    again_inputs.update({n: first[n].select(*wh.INPUT_COLUMNS[n]) for n in DIMS})
    second = wh.load_warehouse(again_inputs, store, new_run_id(), run_timestamp())
    for name in DIMS:
        assert _same(first[name], second[name]), name
    fact_cols = [c for c in first["fact_insurance_charge"].columns if c != "load_utc"]
    assert _same(first["fact_insurance_charge"].select(*fact_cols), second["fact_insurance_charge"].select(*fact_cols))


def test_failed_load_keeps_previous_snapshot(spark, sf001):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    t = wh.read_inputs(spark, sf001)
    good = new_run_id()
    wh.load_warehouse(t, store, good, run_timestamp())
    broken = dict(t)
    # a row of a person the merge does not touch, pointing at a sex key that no lookup holds
    untouched = t["dim_person"].join(t["person"].select("person_id"), "person_id", "left_anti").first()["person_key"]
    broken["dim_person"] = t["dim_person"].withColumn(
        "sex_key", F.when(F.col("person_key") == untouched, F.lit(99)).otherwise(F.col("sex_key")))
    with pytest.raises(LoadCheckError):
        wh.load_warehouse(broken, store, new_run_id(), run_timestamp())
    assert store.current() == good
    assert store.read("dim_person").count() > 0


def test_load_without_policy_dates_writes_nothing(spark, sf001):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    t = wh.read_inputs(spark, sf001)
    undated = dict(t)
    undated["insurance_policy"] = t["insurance_policy"].withColumn("policy_start_dt", F.lit(None).cast("date"))
    snap = new_run_id()
    with pytest.raises(Exception, match="no data"):
        wh.load_warehouse(undated, store, snap, run_timestamp())
    assert store.current() is None
    assert not any(store.is_complete(snap, n) for n in DIMS)


def test_a_resumed_run_that_is_published_last_is_read(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    older, newer = new_run_id(), new_run_id()
    for run in (newer, older):  # the older run was stopped, overtaken and then resumed
        store.write(spark.createDataFrame([(run,)], "run string"), run, "t")
        store.publish(run, ["t"])
    assert store.read("t").first()["run"] == older


def test_replaying_a_published_load_changes_no_file(spark, sf001, tmp_path):
    store, lines = AppendStore(spark, str(tmp_path)), landed_lines(spark, sf001)
    lines = lines.filter("file_name = '" + lines.agg(F.min("file_name")).first()[0] + "'")
    append_load(lines, store, "load-1", run_timestamp())
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    append_load(lines, store, "load-1", run_timestamp())
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == before
