"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, no global windows."""

import pytest
from pyspark.sql import functions as F

from memberstar.jobs import reports, staging, warehouse
from memberstar.operators import components, dimensions
from memberstar.operators.keys import assign_dense_keys
from memberstar.plans import append_load, enforcement
from memberstar.plans import warehouse as wh
from memberstar.session import run_timestamp
from memberstar.sources.tables import empty_table
from memberstar.streaming import intake
from memberstar.streaming.batches import BatchOutputs


def plan_text(df, mode: str = "formatted") -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    )


def assert_jvm_only(text: str) -> None:
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
               "BroadcastNestedLoopJoin"):
        assert op not in text, op


def test_flagship_plan(spark, sf001):
    text = plan_text(reports.avg_charge_by_segment(spark, sf001))
    assert_jvm_only(text)
    # the policy scan reads only the three columns the star needs, and pushes the date filter down
    assert "ReadSchema: struct<policy_id:bigint,person_id:bigint,policy_start_dt:date>" in text
    assert "IsNotNull(policy_start_dt)" in text
    # windows are per person, never over the whole table in one task
    assert "SinglePartition" not in text


@pytest.fixture
def small_skew(spark):
    """Settings under which adaptive execution splits partitions of a few kilobytes, as it does large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """The executed plans of all tables that the given module writes to shared storage."""
    def watch(module):
        plans, write = [], module.write_scratch

        def record(df, name):
            plans.append(executed_plan(df))
            return write(df, name)

        monkeypatch.setattr(module, "write_scratch", record)
        return plans

    return watch


def test_hot_policy_holder_is_split_across_tasks(spark, sf01, small_skew):
    """A holder with every policy: adaptive execution splits that person_id's join partition."""
    t = wh.read_inputs(spark, sf01)
    # made-up hot key: person 1 holds every policy
    t["insurance_policy"] = t["insurance_policy"].withColumn("person_id", F.lit(1).cast("bigint"))
    report = wh.star(t).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    assert "skew=true" in executed_plan(report)
    assert sum(r["n"] for r in report.collect()) > 0


def _mostly_one_file(spark):
    """Made-up landed lines, most of them of one file."""
    name = F.when(F.col("id") % 50 > 0, "hot").otherwise(F.concat(F.lit("f"), "id"))
    landed = F.lit("2024-01-01").cast("timestamp")
    return spark.range(0, 40000, 1, 8).select(name.alias("file_name"), landed.alias("landed_at"), F.col("id").alias("line_no"))


def test_hot_file_is_split_when_new_files_are_chosen(spark, small_skew):
    assert "skew=true" in executed_plan(append_load.files_landed(_mostly_one_file(spark)))


def test_hot_file_is_split_in_a_stream(spark, small_skew, tmp_path):
    lines = intake.first_delivery_lines(_mostly_one_file(spark), BatchOutputs(spark, str(tmp_path)), 0)
    assert "skew=true" in executed_plan(lines)
    assert lines.count() == 40000


def test_hot_value_is_split_when_repeated_values_are_sought(spark, small_skew, written_plans):
    plans = written_plans(enforcement)
    rows = spark.range(0, 40000, 1, 8).select("id", F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id")).alias("v"), F.lit(None).cast("string").alias("reason"))
    marked = enforcement._repeated(rows, "id", "v")
    assert any("skew=true" in p for p in plans)
    assert marked.filter("reason IS NOT NULL").count() == 39200


def test_node_with_very_many_links_is_split(spark, small_skew, written_plans):
    plans = written_plans(components)
    links = spark.range(1, 40000, 1, 8).select(F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    groups = components.connected_components(links)
    assert any("skew=true" in p for p in plans)
    assert groups.filter("component = 0").count() == 39999


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (reports.smoker_breakdown_by_region, reports.cost_driver_ranking, reports.sliced_report,
                reports.charge_by_bmi_band, warehouse.star_view, staging.file_manifest, staging.reject_rate_by_feed):
        assert_jvm_only(plan_text(job(spark, sf001)))


def test_numbering_has_no_global_window(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 5000 AS k", "id AS v").repartition(7)
    keyed = assign_dense_keys(df, ["k"], "key")
    text = plan_text(keyed)
    assert "Window" not in text
    rows = keyed.orderBy("k").collect()
    assert [r["key"] for r in rows] == list(range(1, 5001))


def test_numbering_ignores_partitioning(spark):
    base = spark.range(0, 3000).selectExpr("CAST(id * 13 % 3000 AS BIGINT) AS k")
    one = {r["k"]: r["key"] for r in assign_dense_keys(base.repartition(1), ["k"], "key").collect()}
    many = {r["k"]: r["key"] for r in assign_dense_keys(base.repartition(11), ["k"], "key").collect()}
    assert one == many


def test_fields_are_typed_once_to_count_reject_reasons(spark, sf001):
    text = plan_text(staging.reject_reason_counts(spark, sf001), "simple").split("Initial Plan")[0]
    # two decimal fields, each typed by one cast
    assert text.count("as decimal(") == 2


@pytest.mark.parametrize("job", [staging.file_manifest, staging.feed_delivery_health])
def test_lines_are_not_sorted_to_list_deliveries(spark, sf001, job):
    plan = plan_text(job(spark, sf001), "simple").split("Initial Plan")[0]
    # the innermost aggregate reads the lines
    assert [line for line in plan.splitlines() if "Aggregate(" in line][-1].count("HashAggregate") == 1
    sort_below = plan[plan.rindex("Aggregate("):]
    assert "Sort [" not in sort_below


def test_merge_into_an_empty_dimension_joins_nothing(spark):
    source = spark.range(5).selectExpr(
        "id AS person_id", "40Y AS age", "0Y AS children", "1L AS sex_key", "1L AS smoker_key", "1L AS region_key")
    merged = dimensions.merge_type1(empty_table(spark, "dim_person"), source, run_timestamp())
    text = plan_text(merged, "extended").partition("== Optimized Logical Plan ==")[2]
    assert "Outer" not in text and "LeftAnti" not in text
    assert [(r.person_key, r.person_id) for r in merged.orderBy("person_key").collect()] == [(i + 1, i) for i in range(5)]
