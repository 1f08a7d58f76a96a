"""Report measures over star rows (one row per fact with its attributes).

Every measure is a partial aggregate: each task combines its rows before the
shuffle, so a segment holding a large share of the policies costs one small
partial row per task. Means and totals are exact decimals (see
``functions.money``). The exact median uses a global sort instead of gathering
a segment's values into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberstar.functions.calendar import day_of_week
from memberstar.functions.money import TOTAL_TYPE as CHARGE_TOTAL
from memberstar.functions.money import DIFF_TYPE, exact_mean, exact_total, mean_difference, mean_of
from memberstar.operators.keys import assign_dense_keys, number_rows, sorted_checkpoint
from memberstar.sources.scratch import write_scratch

CHARGE = "annual_charge"
SEGMENT = ("region", "sex", "smoker")
# Smoker values compared in the premium measures.
SMOKER_YES = "yes"
SMOKER_NO = "no"


def _policies() -> Column:
    return F.count(F.lit(1)).alias("policies")


def _avg() -> Column:
    return exact_mean(CHARGE).alias("avg_charge")


def _smoker_means() -> list[Column]:
    return [
        exact_mean(F.when(F.col("smoker") == SMOKER_YES, F.col(CHARGE))).alias("smoker_avg"),
        exact_mean(F.when(F.col("smoker") == SMOKER_NO, F.col(CHARGE))).alias("non_smoker_avg"),
    ]


def avg_charge_by_segment(star: DataFrame) -> DataFrame:
    """Average charge per (region, sex, smoker), highest first."""
    return star.groupBy(*SEGMENT).agg(_avg()).orderBy(F.desc("avg_charge"), *SEGMENT)


def top_segments(star: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most expensive segments; ties by region, sex, smoker."""
    return star.groupBy(*SEGMENT).agg(_avg()).orderBy(F.desc("avg_charge"), *SEGMENT).limit(n)


def average_charge(star: DataFrame) -> DataFrame:
    """Policies, total and mean charge over all rows."""
    return star.agg(_policies(), exact_total(CHARGE).alias("total_charge"), _avg())


def smoker_premium(star: DataFrame) -> DataFrame:
    """Smoker and non-smoker means and their difference."""
    return star.agg(*_smoker_means()).withColumn("premium", mean_difference("smoker_avg", "non_smoker_avg"))


def premium_ratios(premium: DataFrame) -> DataFrame:
    """Premium as a percentage of the non-smoker mean, and the smoker multiple, as doubles."""
    yes = F.col("smoker_avg").cast("double")
    no = F.col("non_smoker_avg").cast("double")
    usable = yes.isNotNull() & no.isNotNull() & (no != 0)
    return premium.select(
        F.when(usable, F.lit(100.0) * (yes - no) / no).alias("premium_pct"),
        F.when(usable, yes / no).alias("multiple"),
    )


def smoker_premium_pct(star: DataFrame) -> DataFrame:
    return premium_ratios(smoker_premium(star))


def charge_by(star: DataFrame, attribute: str) -> DataFrame:
    """Policies and mean charge per value of one attribute."""
    return star.groupBy(attribute).agg(_policies(), _avg())


def charge_by_region(star: DataFrame) -> DataFrame:
    """Regions by mean charge with a competition rank (1, 1, 3)."""
    per_region = charge_by(star, "region")
    # One row per region: the ranking window is over the aggregated regions only.
    return per_region.withColumn("charge_rank", F.rank().over(Window.orderBy(F.desc("avg_charge"))).cast("int"))


def smoker_comparison(star: DataFrame) -> DataFrame:
    return star.groupBy("smoker").agg(_policies(), exact_total(CHARGE).alias("total_charge"), _avg())


def slice_rows(star: DataFrame, regions: Iterable[str] = (), sexes: Iterable[str] = (),
               smokers: Iterable[str] = (), years: Iterable[int] = ()) -> DataFrame:
    """Rows kept by dashboard slicers: OR within a slicer, AND across; an empty slicer keeps all."""
    out = star
    for column, values in (("region", regions), ("sex", sexes), ("smoker", smokers), ("year", years)):
        values = list(values)
        if values:
            out = out.filter(F.col(column).isin(*values))
    return out


def sliced_report(star: DataFrame, **slicers) -> DataFrame:
    """Headline measures under slicers."""
    kept = slice_rows(star, **slicers)
    return kept.agg(_policies(), _avg(), *_smoker_means()).withColumn(
        "premium", mean_difference("smoker_avg", "non_smoker_avg")
    )


def smoker_breakdown(star: DataFrame, by: str) -> DataFrame:
    """Smoker and non-smoker means and the premium per value of ``by``."""
    return star.groupBy(by).agg(*_smoker_means()).withColumn(
        "premium", mean_difference("smoker_avg", "non_smoker_avg")
    )


def cost_driver_ranking(star: DataFrame, factors: Sequence[str] = ("smoker", "sex", "region")) -> DataFrame:
    """Rank factors by the gap between their highest and lowest group mean.

    Grouping sets compute every factor's group means in one scan.
    """
    grouped = star.groupingSets([[f] for f in factors], *factors).agg(
        _avg(), F.grouping_id(*factors).alias("_gid")
    )
    n = len(factors)
    factor_of = None
    for i, f in enumerate(factors):
        # The grouping id has a 0 bit for the one grouped column.
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        factor_of = F.when(cond, F.lit(f)) if factor_of is None else factor_of.when(cond, F.lit(f))
    per_factor = grouped.groupBy(factor_of.alias("factor")).agg(
        F.count(F.lit(1)).alias("groups"), F.max("avg_charge").alias("max_avg"), F.min("avg_charge").alias("min_avg"),
    ).withColumn("gap", mean_difference("max_avg", "min_avg"))
    # One row per factor: the ranking window sees a handful of rows.
    return per_factor.withColumn("driver_rank", F.rank().over(Window.orderBy(F.desc("gap"))).cast("int"))


def charge_by_year_quarter(star: DataFrame) -> DataFrame:
    d = F.col("policy_start_date")
    return star.groupBy(F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("tinyint").alias("quarter")).agg(
        _policies(), exact_total(CHARGE).alias("total_charge"), _avg()
    )


def policy_starts_by_weekday(star: DataFrame) -> DataFrame:
    d = F.col("policy_start_date")
    return star.groupBy(
        day_of_week(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ).agg(_policies())


def bmi_band(bmi: str | Column = "bmi") -> Column:
    """underweight < 18.5 <= normal < 25 <= overweight < 30 <= obese; NULL stays NULL."""
    b = F.col(bmi) if isinstance(bmi, str) else bmi
    return (
        F.when(b < 18.5, F.lit("underweight"))
        .when(b < 25, F.lit("normal"))
        .when(b < 30, F.lit("overweight"))
        .when(b.isNotNull(), F.lit("obese"))
    )


# Lower bounds of the age bands, in years; a band runs to the next bound.
AGE_BAND_STARTS = (0, 18, 25, 35, 45, 55, 65)


def age_band(age: str | Column = "age") -> Column:
    """'0-17', '18-24', ... '55-64', '65+' from an age in years; NULL stays NULL."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lo, hi in zip(AGE_BAND_STARTS, AGE_BAND_STARTS[1:]):
        cond = a < hi
        label = F.lit(f"{lo}-{hi - 1}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(a.isNotNull(), F.lit(f"{AGE_BAND_STARTS[-1]}+"))


def charge_by_age_band(star: DataFrame) -> DataFrame:
    """Policies and mean charge per age band and smoker value."""
    return star.groupBy(age_band("age").alias("age_band"), "smoker").agg(_policies(), _avg())


def charge_trend_by_region(star: DataFrame) -> DataFrame:
    """Policies and mean charge per region and policy start year: how each region's cost moves over time."""
    return star.groupBy("region", "year").agg(_policies(), _avg())


def policies_per_person(person: DataFrame, policy: DataFrame) -> DataFrame:
    """Persons by the number of policies they hold, zero included.

    Policies are counted per holder with a partial aggregate, so a holder with
    many policies costs one partial row per task; the per-holder counts then
    meet the persons on person_id, both sides unique by then.
    """
    held = policy.groupBy("person_id").agg(F.count(F.lit(1)).alias("_held"))
    rows = person.select("person_id").join(held, "person_id", "left")
    return rows.groupBy(F.coalesce(F.col("_held"), F.lit(0)).cast("int").alias("policies_held")).agg(
        F.count(F.lit(1)).alias("persons")
    )


# Attributes a dashboard slices by.
SLICERS = (*SEGMENT, "year")


def dashboard_cube(star: DataFrame) -> DataFrame:
    """Policies, total and mean charge for every combination of the slicers, with all subtotals.

    NULL in a slicer column means all its values. Policies are first counted per
    full combination, so the 16 groupings expand those few rows and not the
    policies. The row over everything exists without policies too.
    """
    cells = star.groupBy(*SLICERS).agg(
        _policies(), exact_total(CHARGE).alias("total_charge"), F.count(CHARGE).alias("_charges"))
    nothing = star.sparkSession.range(1).select(
        *[F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in SLICERS],
        F.lit(0).cast("bigint").alias("policies"), F.lit(None).cast(CHARGE_TOTAL).alias("total_charge"),
        F.lit(0).cast("bigint").alias("_charges"),
    )
    cube = cells.unionByName(nothing).cube(*SLICERS).agg(
        F.sum("policies").alias("policies"), exact_total("total_charge").alias("total_charge"),
        mean_of(F.sum("total_charge"), F.sum("_charges")).alias("avg_charge"), F.grouping_id(*SLICERS).alias("_grouping"),
    )
    everything = (1 << len(SLICERS)) - 1
    return cube.filter((F.col("policies") > 0) | (F.col("_grouping") == everything)).drop("_grouping")


def renewal_charge_change(policy: DataFrame, charge: DataFrame) -> DataFrame:
    """Per year of renewal, how the annual charge moved from a person's previous policy.

    Policies with a start date are numbered in the order of person, start date
    and policy id; a renewal meets its predecessor on the number before its own.
    A person with very many policies is thus spread over tasks, which a window
    per person would not do.
    """
    dated = policy.filter(F.col("person_id").isNotNull() & F.col("policy_start_dt").isNotNull()).select(
        "policy_id", "person_id", "policy_start_dt")
    priced = dated.join(charge.select("policy_id", CHARGE), "policy_id", "left")
    placed = assign_dense_keys(priced, ["person_id", "policy_start_dt", "policy_id"], "_place")
    previous = placed.select("person_id", (F.col("_place") + 1).alias("_place"), F.col(CHARGE).alias("_previous"))
    change = F.col("change")
    return (
        placed.join(previous, ["person_id", "_place"])
        .select(F.year("policy_start_dt").cast("smallint").alias("year"), (F.col(CHARGE) - F.col("_previous")).alias("change"))
        .groupBy("year").agg(
            F.count(F.lit(1)).alias("renewals"), F.count(change).alias("compared"),
            F.count_if(change > 0).alias("increases"), F.count_if(change < 0).alias("decreases"),
            mean_of(F.sum(change), F.count(change), DIFF_TYPE).alias("avg_change"),
        )
    )


# Shares of the most expensive policies (percent of policies) whose part of all charges is reported.
CONCENTRATION_SHARES = (1, 10, 20)


def charge_concentration(star: DataFrame, shares: Sequence[int] = CONCENTRATION_SHARES) -> DataFrame:
    """Part of the total annual charge carried by the most expensive ``s`` percent of policies, per ``s``.

    Policies are ranked by charge, highest first (policy_id breaks ties), with
    the dense-key operator: a range sort and per-partition offsets, never a
    window over all rows. The top ``s`` percent are the first ceil(n * s / 100)
    ranks; n comes in as a scalar subquery, so no side is cross-joined.
    """
    ranked = assign_dense_keys(star.select("policy_id", CHARGE), [F.desc(CHARGE), "policy_id"], "_rank")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    cut = {s: F.ceil(n * F.lit(s) / F.lit(100)) for s in shares}
    sums = ranked.agg(
        exact_total(CHARGE).alias("_all"),
        *[exact_total(F.when(F.col("_rank") <= cut[s], F.col(CHARGE))).alias(f"_top{s}") for s in shares],
    )
    return sums.select(F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("top_pct"),
            cut[s].cast("bigint").alias("policies"),
            F.coalesce(F.col(f"_top{s}"), F.lit(0).cast(CHARGE_TOTAL)).alias("top_charge"),
            F.col("_all").alias("total_charge"),
            (F.col(f"_top{s}") / F.col("_all")).cast("double").alias("charge_share"),
        )
        for s in shares
    ])))


def charge_by_bmi_band(policy: DataFrame, charge: DataFrame, health_profile: DataFrame) -> DataFrame:
    """Mean charge per BMI band and smoker, over priced policies whose holder has a profile."""
    rows = (
        policy.select("policy_id", "person_id")
        .join(charge.select("policy_id", CHARGE), "policy_id")
        .join(health_profile.select("person_id", "bmi", "smoker"), "person_id")
    )
    return rows.groupBy(bmi_band("bmi").alias("bmi_band"), "smoker").agg(_policies(), _avg())


def policy_status_summary(policy: DataFrame, charge: DataFrame) -> DataFrame:
    priced = charge.select("policy_id", CHARGE).withColumn("_priced", F.lit(True))
    rows = policy.select("policy_id", "policy_status").join(priced, "policy_id", "left")
    return rows.groupBy("policy_status").agg(
        _policies(),
        F.count("_priced").alias("priced_policies"),
        exact_total(CHARGE).alias("total_charge"),
    )


def currency_totals(charge: DataFrame) -> DataFrame:
    return charge.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("charges"), exact_total(CHARGE).alias("total_charge")
    )


def approx_quantiles(star: DataFrame, by: str = "smoker", probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (rank error about 1/accuracy)."""
    qs = F.percentile_approx(F.col(CHARGE).cast("double"), list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return star.groupBy(by).agg(qs.alias("_q")).select(by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _null_safe_on(group: Sequence[str], prefix: str) -> Column:
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
        cond = c if cond is None else (cond & c)
    return cond


def exact_median(rows: DataFrame, group: Sequence[str], value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per group, as a double, without gathering a group into one task.

    All rows are globally range-sorted by (group, value with NULLs first,
    tiebreak) and numbered densely, so each group is a contiguous run of
    numbers whose non-NULL values come after its NULLs; the middle positions
    follow from the run's first number and counts. ``policies`` counts every
    row of the group. ``tiebreak`` must be unique.
    """
    kept = rows.select(*group, value, tiebreak)
    order = [*group, F.col(value).asc_nulls_first(), tiebreak]
    numbered = number_rows(sorted_checkpoint(kept, order), {"_pos": None})["_pos"]
    spans = numbered.groupBy(*group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("policies"), F.count(value).alias("_n"),
    )
    # one row a group, written so that Spark sees how small it is and does not shuffle the rows again by group
    spans = write_scratch(spans.select(*[F.col(g).alias(f"_s_{g}") for g in group], "_first", "policies", "_n"), "group-spans")
    # 1-based rank among the group's non-NULL values
    rank = F.col("_pos") - F.col("_first") - (F.col("policies") - F.col("_n")) + 1
    middle = numbered.join(spans, _null_safe_on(group, "_s_")).filter(
        F.col(value).isNotNull()
        & ((rank == F.floor((F.col("_n") + 1) / 2)) | (rank == F.floor(F.col("_n") / 2) + 1))
    )
    medians = middle.groupBy(*group).agg(F.avg(F.col(value).cast("double")).alias("median_charge"))
    medians = medians.select(*[F.col(g).alias(f"_m_{g}") for g in group], "median_charge")
    sized = spans.select(*[F.col(f"_s_{g}").alias(g) for g in group], "policies")
    return sized.join(medians, _null_safe_on(group, "_m_"), "left").select(*group, "policies", "median_charge")
