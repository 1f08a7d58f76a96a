"""Report jobs over the star rows against their reference SQL."""

from decimal import Decimal

import pytest

from memberstar.jobs import reports, warehouse, warehouse_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (reports.avg_charge_by_segment, sql.SEGMENT_AVERAGES_SQL),
    (reports.top_segments, sql.TOP_SEGMENTS_SQL),
    (reports.average_charge, sql.AVERAGE_CHARGE_SQL),
    (reports.smoker_premium, sql.SMOKER_PREMIUM_SQL),
    (reports.smoker_premium_pct, sql.SMOKER_PREMIUM_PCT_SQL),
    (reports.charge_by_region, sql.REGION_RANKING_SQL),
    (reports.charge_by_sex, sql.SEX_AVERAGES_SQL),
    (reports.charge_by_age, sql.AGE_AVERAGES_SQL),
    (reports.charge_by_children, sql.CHILDREN_AVERAGES_SQL),
    (reports.smoker_comparison, sql.SMOKER_COMPARISON_SQL),
    (reports.sliced_report, sql.SLICED_REPORT_SQL),
    (reports.smoker_breakdown_by_region, sql.REGION_BREAKDOWN_SQL),
    (reports.smoker_breakdown_by_sex, sql.SEX_BREAKDOWN_SQL),
    (reports.cost_driver_ranking, sql.COST_DRIVERS_SQL),
    (reports.charge_by_year_quarter, sql.YEAR_QUARTER_SQL),
    (reports.policy_starts_by_weekday, sql.WEEKDAY_STARTS_SQL),
    (reports.charge_by_bmi_band, sql.BMI_BANDS_SQL),
    (reports.policy_status_summary, sql.STATUS_SUMMARY_SQL),
    (reports.currency_totals, sql.CURRENCY_TOTALS_SQL),
    (reports.charge_by_age_band, sql.AGE_BANDS_SQL),
    (reports.charge_trend_by_region, sql.REGION_TREND_SQL),
    (reports.policies_per_person, sql.POLICIES_PER_PERSON_SQL),
    (reports.charge_concentration, sql.CHARGE_CONCENTRATION_SQL),
    (reports.renewal_charge_change, sql.RENEWAL_CHANGES_SQL),
    (warehouse.publish_dashboard_cube, sql.DASHBOARD_CUBE_SQL),
    (reports.policies_in_force, sql.POLICIES_IN_FORCE_SQL),
    (reports.charge_against_going_rate, sql.GOING_RATES_SQL),
    (warehouse.refresh_dashboard_cube, sql.CUBE_CHANGES_SQL),
    (warehouse.keep_person_history, sql.PERSON_HISTORY_SQL),
    (reports.median_charge_by_segment, sql.SEGMENT_MEDIANS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), query, sf001)


@pytest.mark.parametrize("job,query", CASES[:4] + CASES[-5:], ids=[c[0].__name__ for c in CASES[:4] + CASES[-5:]])
def test_matches_reference_on_odd_tables(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), query, odd)


def test_flagship_order(spark, sf001):
    rows = reports.avg_charge_by_segment(spark, sf001).collect()
    averages = [r["avg_charge"] for r in rows]
    assert averages == sorted(averages, reverse=True)


def test_quantiles_within_rank_error(spark, sf001):
    star = reports.star_rows(spark, sf001).select("smoker", "annual_charge").collect()
    got = {r["smoker"]: r for r in reports.approx_charge_quantiles(spark, sf001).collect()}
    groups = {}
    for r in star:
        groups.setdefault(r["smoker"], []).append(float(r["annual_charge"]))
    for smoker, values in groups.items():
        n = len(values)
        prev = None
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = got[smoker][name]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
            assert prev is None or prev <= v
            prev = v


def test_exact_median_brute_force(spark):
    import random
    import statistics
    from decimal import Decimal

    from memberstar.operators import reports as ops

    rnd = random.Random(5)
    rows = []
    for i in range(2000):
        group = rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.05 else Decimal(rnd.randint(0, 500)) / 4
        rows.append((group, value, i))
    rows.append(("solo", Decimal("7.25"), 5000))
    rows.append(("empty", None, 5001))
    df = spark.createDataFrame(rows, "g string, v decimal(12,2), id bigint")
    got = {r["g"]: (r["policies"], r["median_charge"]) for r in ops.exact_median(df, ["g"], "v", "id").collect()}
    for group in {r[0] for r in rows}:
        values = [float(r[1]) for r in rows if r[0] == group and r[1] is not None]
        size = sum(1 for r in rows if r[0] == group)
        expected = statistics.median(values) if values else None
        assert got[group] == (size, expected), group


def test_charge_concentration_by_brute_force(spark):
    import math

    from memberstar.operators import reports as ops

    # made-up policies: ties at the cut, a negative charge, 23 policies so cuts round up
    charges = [Decimal(v) for v in ("500.00", "500.00", "500.00", "120.50", "99.99", "-5.00")] + \
        [Decimal("10.00") + i for i in range(17)]
    star = spark.createDataFrame([(i, c) for i, c in enumerate(charges)], "policy_id bigint, annual_charge decimal(12,2)")
    got = {r["top_pct"]: r for r in ops.charge_concentration(star).collect()}
    total = sum(charges)
    ordered = sorted(charges, reverse=True)
    for s in (1, 10, 20):
        k = math.ceil(len(charges) * s / 100)
        assert got[s]["policies"] == k
        assert got[s]["top_charge"] == sum(ordered[:k])
        assert got[s]["total_charge"] == total
        assert abs(got[s]["charge_share"] - float(sum(ordered[:k]) / total)) < 1e-12
    text = ops.charge_concentration(star)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_policies_per_person_counts_persons_without_policies(spark):
    from memberstar.operators import reports as ops

    # made-up ids: persons 2 and 3 hold nothing, policy 13 points at a person that does not exist
    person = spark.createDataFrame([(1,), (2,), (3,), (4,)], "person_id bigint")
    policy = spark.createDataFrame([(1,), (1,), (4,), (1,), (9,)], "person_id bigint")
    got = {r["policies_held"]: r["persons"] for r in ops.policies_per_person(person, policy).collect()}
    held = {p: sum(1 for (q,) in [(1,), (1,), (4,), (1,), (9,)] if q == p) for p in (1, 2, 3, 4)}
    expected = {}
    for n in held.values():
        expected[n] = expected.get(n, 0) + 1
    assert got == expected == {3: 1, 0: 2, 1: 1}


def test_region_trend_adds_up_to_the_headline(spark, sf001):
    head = reports.average_charge(spark, sf001).first()
    trend = reports.charge_trend_by_region(spark, sf001).collect()
    assert sum(r["policies"] for r in trend) == head["policies"]
    # each group mean is rounded to six places, so the rebuilt total is within half a micro-dollar per policy
    rebuilt = sum(r["avg_charge"] * r["policies"] for r in trend)
    assert abs(rebuilt - head["total_charge"]) <= head["policies"] * Decimal("0.0000005")


def test_dashboard_cube_without_policies_has_the_portfolio_row(spark):
    from memberstar.operators import reports as ops

    star = spark.createDataFrame(
        [], "region string, sex string, smoker string, year smallint, annual_charge decimal(12,2)")
    assert [tuple(r) for r in ops.dashboard_cube(star).collect()] == [(None, None, None, None, 0, None, None)]
