"""Learned models of the annual charge, trained with Spark ML.

Training rows are priced policies whose holder has a person and a health
profile with every attribute present. Categories are indexed (unseen or odd
values get their own slot), numeric attributes are used as they are, and the
fitted model is deterministic, so equal attributes always get equal
predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("sex", "smoker", "region")
NUMBERS = ("age", "bmi", "children")
ATTRIBUTES = ("age", "sex", "bmi", "children", "smoker", "region")
LABEL = "label"


def training_rows(policy: DataFrame, charge: DataFrame, person: DataFrame, health_profile: DataFrame) -> DataFrame:
    """(policy_id, six attributes, label) for priced policies with complete holder attributes."""
    rows = (
        policy.select("policy_id", "person_id")
        .join(charge.select("policy_id", "annual_charge"), "policy_id")
        .join(person.select("person_id", "age", "sex", "children", "region"), "person_id")
        .join(health_profile.select("person_id", "bmi", "smoker"), "person_id")
    )
    complete = None
    for c in (*ATTRIBUTES, "annual_charge"):
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else (complete & cond)
    return rows.filter(complete).select(
        "policy_id",
        *[F.col(c).cast("double").alias(c) for c in NUMBERS],
        *CATEGORIES,
        F.col("annual_charge").cast("double").alias(LABEL),
    )


def holdout_split(rows: DataFrame, test_share: float, seed: int, key: str = "policy_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) by a seeded hash of ``key``: the same rows fall in the same part however they are partitioned."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000))
    is_test = bucket < F.lit(int(round(test_share * 10_000)))
    return rows.filter(~is_test), rows.filter(is_test)


def _features() -> list:
    """Index the categories (alphabetical, odd values kept; one pass for all three) and assemble them with the numbers."""
    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_idx" for c in CATEGORIES],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_idx" for c in CATEGORIES]], outputCol="features")
    return [indexer, assembler]


# Split candidates of a numeric attribute; a category needs one for each of its values.
NUMERIC_BINS = 64


def fit_with_features(regressor: GBTRegressor | RandomForestRegressor, rows: DataFrame) -> PipelineModel:
    """Fit the feature steps, then ``regressor`` with a bin for every category value seen (and one for unseen ones)."""
    features = Pipeline(stages=_features()).fit(rows)
    values = max(len(labels) for labels in features.stages[0].labelsArray)
    fitted = regressor.setMaxBins(max(NUMERIC_BINS, values + 1)).fit(features.transform(rows))
    return PipelineModel(stages=[*features.stages, fitted])


def fit_charge_model(rows: DataFrame, max_iter: int = 15, max_depth: int = 5, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the six attributes; trees capture the smoker-by-BMI jump in charges."""
    return fit_with_features(
        GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="predicted_charge",
                     maxIter=max_iter, maxDepth=max_depth, seed=seed), rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("policy_id", F.col("predicted_charge").cast("double").alias("predicted_charge"))


def charge_deviations(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Per valid staged row its charge, the one that the model expects for its attributes, and the difference."""
    rows = valid.select(
        "row_id", "charges_d",
        F.col("age_i").cast("double").alias("age"), F.col("bmi_d").cast("double").alias("bmi"),
        F.col("children_i").cast("double").alias("children"),
        F.col("sex_txt").alias("sex"), F.col("smoker_txt").alias("smoker"), F.col("region_txt").alias("region"),
    )
    expected = F.col("predicted_charge")
    return model.transform(rows).select(
        "row_id", "charges_d", expected.alias("expected_charge"), (F.col("charges_d").cast("double") - expected).alias("deviation"))


def r_squared(predictions: DataFrame, label: str = LABEL, prediction: str = "predicted_charge") -> DataFrame:
    """One row: 1 - SSE / SST over the given rows, in one pass.

    SST is n times the population variance, which Spark accumulates as merged
    central moments; the shortcut sum(y^2) - sum(y)^2 / n cancels badly when
    n is large.
    """
    y = F.col(label)
    sse = F.sum((y - F.col(prediction)) ** 2)
    sst = F.var_pop(y) * F.count(y)
    return predictions.agg((F.lit(1.0) - sse / sst).alias("r2"))


def attribute_importance(rows: DataFrame, num_trees: int = 60, max_depth: int = 6, seed: int = 7,
                         attributes: Sequence[str] = ATTRIBUTES) -> list[tuple[str, float]]:
    """Impurity-based importance of each attribute in a random forest of the charge, summed per attribute."""
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, seed=seed)
    model = fit_with_features(forest, rows)
    importances = model.stages[-1].featureImportances.toArray()
    inputs = [*NUMBERS, *CATEGORIES]
    by_input = dict(zip(inputs, importances))
    return [(a, float(by_input[a])) for a in attributes]
