"""Linking persons loaded twice, keeping their history, and the laws of a refreshed cube. All rows are made up."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from memberstar.jobs import staging, staging_sql, warehouse
from memberstar.operators import cube, history, linkage, reports
from memberstar.session import output_root
from memberstar.sources.tables import SnapshotStore
from tests.oracle import assert_same_rows

VALUES = ("a", "b", "c", "d")


def test_links_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [(i, *(rng.randrange(5) for _ in VALUES)) for i in range(-40, 80)] + [(1000 + i, 9, 9, 9, 9) for i in range(50)]
    group = {r[0]: r[0] for r in rows}
    for x, y in itertools.combinations(rows, 2):
        if sum(p == q for p, q in zip(x[1:], y[1:])) >= 3:
            low, high = sorted((group[x[0]], group[y[0]]))
            group = {k: low if g == high else g for k, g in group.items()}
    shared = {g for g in group.values() if list(group.values()).count(g) > 1}
    records = spark.createDataFrame(rows, "person_id bigint, " + ", ".join(f"{v} int" for v in VALUES)).repartition(4)
    found = linkage.link_records(records, VALUES).collect()
    assert len(found) == len({r.person_id for r in found})
    assert {r.person_id: r.member_id for r in found} == {k: g for k, g in group.items() if g in shared}
    assert linkage.link_records(records.limit(0), VALUES).count() == 0


def test_merging_again_adds_no_version(spark):
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    columns = "person_id bigint, age tinyint, children tinyint, sex_key bigint, smoker_key bigint, region_key bigint"
    given = spark.createDataFrame([(1, 30, 0, 1, 1, 1, at[0]), (2, 40, 1, 1, 1, 1, at[0]), (3, 50, 1, 1, 1, 1, at[0])], columns + ", created_utc timestamp")
    source = spark.createDataFrame([(1, 31, 0, 1, 1, 1), (2, 40, None, 1, 1, 1), (4, 20, 0, 1, 1, 1)], columns)
    once = history.merge_history(history.first_versions(given), source, at[1])
    assert {(r.person_id, r.version_no, r.age, r.children, r.valid_from.day, r.valid_to and r.valid_to.day) for r in once.collect()} == {
        (1, 1, 30, 0, 1, 2), (1, 2, 31, 0, 2, None), (2, 1, 40, 1, 1, 2), (2, 2, 40, None, 2, None), (3, 1, 50, 1, 1, None), (4, 1, 20, 0, 2, None)}
    assert sorted(history.merge_history(once, source, at[2]).collect()) == sorted(once.collect())
    back = history.merge_history(once, source.filter("person_id = 1").withColumn("age", F.lit(30).cast("tinyint")), at[3])
    assert [(r.version_no, r.age) for r in back.filter("person_id = 1").orderBy("version_no").collect()] == [(1, 30), (2, 31), (3, 30)]


def test_refreshed_cube_equals_a_rebuild(spark, sf001):
    warehouse.refresh_dashboard_cube(spark, sf001)
    refreshed = SnapshotStore(spark, f"{output_root(spark)}/refreshed_cube").read("dashboard_cube")
    rebuilt = warehouse.publish_dashboard_cube(spark, sf001)
    assert sorted(map(str, refreshed.select(*rebuilt.columns).collect())) == sorted(map(str, rebuilt.collect()))
    none = cube.cube_changes(refreshed, rebuilt.select(*reports.SLICERS, "policies", "total_charge").limit(0))
    assert none.count() == 0


def test_sender_reports(spark, sf001):
    assert_same_rows(staging.reject_rate_shift(spark, sf001), staging_sql.REJECT_SHIFTS_SQL, sf001)
    assert_same_rows(staging.return_rejected_lines(spark, sf001), staging_sql.RETURNED_LINES_SQL, sf001)
