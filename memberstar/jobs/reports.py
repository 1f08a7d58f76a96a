"""Dashboard and analysis reports over the warehouse the given tables load.

Star-based reports compute the star rows lazily (policies with their charge,
merged person values and start-date calendar attributes) and aggregate them
in the same Spark job, without writing the warehouse first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberstar.operators import portfolio, reports
from memberstar.plans import warehouse as wh
from memberstar.sources.tables import read_table

# Slicer values of the sliced executive report.
SLICED_REGIONS = ("southeast", "southwest")
SLICED_YEARS = (2023, 2024)


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rows of the warehouse the tables in ``data_dir`` would load."""
    return wh.star(wh.read_inputs(spark, data_dir))


def avg_charge_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: mean annual charge per region, sex and smoker segment, highest first."""
    return reports.avg_charge_by_segment(star_rows(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive segments."""
    return reports.top_segments(star_rows(spark, data_dir), 10)


def average_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, total and mean charge."""
    return reports.average_charge(star_rows(spark, data_dir))


def smoker_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more smokers pay on average, in dollars."""
    return reports.smoker_premium(star_rows(spark, data_dir))


def smoker_premium_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker premium in percent of the non-smoker mean, and the smoker multiple."""
    return reports.smoker_premium_pct(star_rows(spark, data_dir))


def charge_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions by mean charge, ranked."""
    return reports.charge_by_region(star_rows(spark, data_dir))


def charge_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and mean charge per sex."""
    return reports.charge_by(star_rows(spark, data_dir), "sex")


def charge_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and mean charge per age in years, showing how cost rises with age."""
    return reports.charge_by(star_rows(spark, data_dir), "age")


def charge_by_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and mean charge per number of dependent children."""
    return reports.charge_by(star_rows(spark, data_dir), "children")


def smoker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smokers and non-smokers side by side: policies, total and mean charge per smoker value."""
    return reports.smoker_comparison(star_rows(spark, data_dir))


def sliced_report(spark: SparkSession, data_dir: str, regions=SLICED_REGIONS, sexes=(), smokers=(),
                  years=SLICED_YEARS) -> DataFrame:
    """Headline measures under region, sex, smoker and year slicers."""
    return reports.sliced_report(star_rows(spark, data_dir), regions=regions, sexes=sexes, smokers=smokers, years=years)


def smoker_breakdown_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker and non-smoker means and the premium per region."""
    return reports.smoker_breakdown(star_rows(spark, data_dir), "region")


def smoker_breakdown_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker and non-smoker means and the premium per sex."""
    return reports.smoker_breakdown(star_rows(spark, data_dir), "sex")


def cost_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker status, sex and region ranked by the spread of their group means."""
    return reports.cost_driver_ranking(star_rows(spark, data_dir))


def charge_by_year_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, total and mean charge per calendar year and quarter of the start date."""
    return reports.charge_by_year_quarter(star_rows(spark, data_dir))


def policy_starts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy starts per weekday (Monday = 1) with day name and weekend flag."""
    return reports.policy_starts_by_weekday(star_rows(spark, data_dir))


def charge_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and mean charge per age band (0-17, 18-24, ..., 65+) and smoker value."""
    return reports.charge_by_age_band(star_rows(spark, data_dir))


def charge_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and mean charge per region and start year."""
    return reports.charge_trend_by_region(star_rows(spark, data_dir))


def policies_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons hold no policy, one policy, two policies and so on (core tables)."""
    return reports.policies_per_person(
        read_table(spark, data_dir, "person", ["person_id"]),
        read_table(spark, data_dir, "insurance_policy", ["person_id"]),
    )


def renewal_charge_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How annual charges move when a person's policy is followed by the next one, per year of renewal."""
    return reports.renewal_charge_change(
        read_table(spark, data_dir, "insurance_policy", ["policy_id", "person_id", "policy_start_dt"]),
        read_table(spark, data_dir, "policy_charge", ["policy_id", "annual_charge"]),
    )


def charge_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all charges carried by the most expensive 1, 10 and 20 percent of policies."""
    return reports.charge_concentration(star_rows(spark, data_dir))


def charge_by_bmi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge by BMI band and smoker, from the core tables (BMI never reaches the warehouse)."""
    return reports.charge_by_bmi_band(
        read_table(spark, data_dir, "insurance_policy", ["policy_id", "person_id"]),
        read_table(spark, data_dir, "policy_charge", ["policy_id", "annual_charge"]),
        read_table(spark, data_dir, "health_profile", ["person_id", "bmi", "smoker"]),
    )


def policy_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies per stored status, how many are priced, and their total charge."""
    return reports.policy_status_summary(
        read_table(spark, data_dir, "insurance_policy", ["policy_id", "policy_status"]),
        read_table(spark, data_dir, "policy_charge", ["policy_id", "annual_charge"]),
    )


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and exact totals per stored currency code, NULL included."""
    return reports.currency_totals(read_table(spark, data_dir, "policy_charge", ["currency_code", "annual_charge"]))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the charge per smoker status."""
    return reports.approx_quantiles(star_rows(spark, data_dir), "smoker")


def median_charge_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median charge per region, sex and smoker segment."""
    return reports.exact_median(star_rows(spark, data_dir), reports.SEGMENT, "annual_charge", "policy_id")


def policies_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies in force and their total charge, per day and region."""
    return portfolio.policies_in_force(
        read_table(spark, data_dir, "insurance_policy", ["policy_id", "person_id", "policy_start_dt", "policy_status"]),
        read_table(spark, data_dir, "policy_charge", ["policy_id", "annual_charge"]),
        read_table(spark, data_dir, "person", ["person_id", "region"]),
    )


def charge_against_going_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's charge against its segment's mean charge in the latest month before it started."""
    return portfolio.charge_against_going_rate(star_rows(spark, data_dir))
