"""Dimension operators on small made-up tables: Type-1 merge, lookup growth, calendar attributes."""

import datetime as dt

from memberstar.operators import dimensions

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
DIM = "person_key bigint, person_id bigint, age tinyint, children tinyint, sex_key bigint, smoker_key bigint, " \
      "region_key bigint, created_utc timestamp"
SRC = "person_id bigint, age tinyint, children tinyint, sex_key bigint, smoker_key bigint, region_key bigint"


def test_type1_merge(spark):
    target = spark.createDataFrame([(1, 10, 30, 0, 1, 1, 1, T0), (2, 20, 40, 0, 1, 1, 1, T0), (3, 30, 50, 0, 1, 1, 1, T0)], DIM)
    source = spark.createDataFrame([(10, 31, 0, 1, 1, 1), (20, 40, 0, 1, 1, 1), (5, 25, 0, 1, 1, 1)], SRC)
    out = {r["person_id"]: r for r in dimensions.merge_type1(target, source, T1).collect()}
    assert (out[10]["person_key"], out[10]["age"], out[10]["created_utc"]) == (1, 31, T0)
    assert (out[20]["person_key"], out[20]["age"], out[20]["created_utc"]) == (2, 40, T0)
    assert (out[30]["person_key"], out[30]["age"], out[30]["created_utc"]) == (3, 50, T0)
    assert (out[5]["person_key"], out[5]["age"], out[5]["created_utc"]) == (4, 25, T1)
    outcomes = {r["outcome"]: r["persons"] for r in dimensions.merge_outcomes(target, source).collect()}
    assert outcomes == {"inserted": 1, "updated": 1, "unchanged": 1, "untouched": 1}


def test_merge_rerun_changes_nothing(spark):
    target = spark.createDataFrame([(7, 10, 30, 0, 1, 1, 1, T0)], DIM)
    source = spark.createDataFrame([(10, 31, 0, 1, 1, 1), (11, 22, 2, 2, 2, 2)], SRC)
    once = dimensions.merge_type1(target, source, T1)
    twice = dimensions.merge_type1(once, source, T1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_lookup_growth(spark):
    existing = spark.createDataFrame([(1, "southeast")], "region_key bigint, region string")
    values = spark.createDataFrame([("northeast",), ("southeast",), ("northeast",), (None,)], "region string")
    out = sorted(map(tuple, dimensions.extend_lookup(existing, values, "region", "region_key").collect()))
    assert out == [(1, "southeast"), (2, "northeast")]


def test_calendar_examples(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 12, 25), dt.date(2025, 1, 6))], "start_date date, end_date date")
    cal = {r["date_key"]: r for r in dimensions.build_calendar(bounds).collect()}
    assert len(cal) == 379
    assert (cal[20231225]["quarter"], cal[20231225]["day_name"], cal[20231225]["day_of_week"]) == (4, "Monday", 1)
    feb29 = cal[20240229]
    assert (feb29["quarter"], feb29["month_name"], feb29["day_name"], feb29["day_of_week"], feb29["is_weekend"]) == \
        (1, "February", "Thursday", 4, False)
    assert (cal[20240907]["day_of_week"], cal[20240907]["is_weekend"]) == (6, True)
    assert (cal[20241229]["day_name"], cal[20241229]["day_of_week"], cal[20241229]["is_weekend"]) == ("Sunday", 7, True)
    sunday_first = {r["date_key"]: r for r in dimensions.build_calendar(bounds, week_start="sunday").collect()}
    assert sunday_first[20241229]["day_of_week"] == 1


def test_date_bounds_fail_without_dates(spark):
    empty = spark.createDataFrame([(1, None)], "policy_id bigint, policy_start_dt date")
    try:
        dimensions.date_bounds(empty).collect()
    except Exception as err:
        assert "no data" in str(err)
    else:
        raise AssertionError("bounds of a table without dates must fail")
