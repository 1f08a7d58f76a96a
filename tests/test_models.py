"""Learned charge model: held-in accuracy, determinism, saved model; learned driver ranking."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from memberstar.jobs import models, staging
from memberstar.operators import model
from memberstar.session import output_root


def test_charge_model_fits_well_and_is_consistent(spark, sf01):
    predictions = models.charge_model(spark, sf01)
    rows = models._training_rows(spark, sf01)
    scored = rows.join(predictions, "policy_id")
    assert predictions.count() == rows.count()
    assert model.r_squared(scored).first()["r2"] >= 0.70
    features = ["age", "sex", "bmi", "children", "smoker", "region"]
    spread = scored.groupBy(*features).agg(F.countDistinct("predicted_charge").alias("n"))
    assert spread.filter(F.col("n") > 1).count() == 0


def test_charge_model_is_saved(spark, sf001):
    models.charge_model(spark, sf001)
    root = f"{output_root(spark)}/models/charge_model"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    saved = sorted(s.getPath().toString() for s in fs.listStatus(p))
    loaded = PipelineModel.load(saved[-1])
    kinds = [type(stage).__name__ for stage in loaded.stages]
    assert kinds == ["StringIndexerModel", "VectorAssembler", "GBTRegressionModel"]


def test_cost_driver_model_ranks_smoker_first(spark, sf01):
    ranking = {r["attribute"]: r for r in models.cost_driver_model(spark, sf01).collect()}
    assert set(ranking) == {"age", "sex", "bmi", "children", "smoker", "region"}
    assert ranking["smoker"]["driver_rank"] == 1
    assert abs(sum(r["importance"] for r in ranking.values()) - 1.0) < 1e-6


def test_charge_model_holds_out(spark, sf01):
    row = models.charge_model_holdout(spark, sf01).first()
    assert row["test_rows"] > 0 and row["train_rows"] > row["test_rows"]
    assert row["test_r2"] >= 0.70


def test_r_squared_matches_a_direct_computation(spark):
    # large, nearly equal labels: the case where sum(y^2) - sum(y)^2 / n loses its digits
    ys = [1e9 + v for v in (0.5, 1.5, 2.0, 4.0, 7.25, 7.25, 11.0)]
    preds = [1e9 + v for v in (1.0, 1.0, 2.5, 3.5, 6.0, 8.0, 10.0)]
    rows = spark.createDataFrame(list(zip(ys, preds)), "label double, predicted_charge double")
    mean = sum(ys) / len(ys)
    sse = sum((y - p) ** 2 for y, p in zip(ys, preds))
    sst = sum((y - mean) ** 2 for y in ys)
    assert model.r_squared(rows).first()["r2"] == pytest.approx(1 - sse / sst, rel=1e-6)


def test_holdout_split_is_disjoint_complete_and_stable(spark):
    rows = spark.range(0, 5000).withColumnRenamed("id", "policy_id")
    parts = []
    for n in (1, 7):
        train, test = model.holdout_split(rows.repartition(n), 0.2, 11)
        parts.append(({r[0] for r in train.collect()}, {r[0] for r in test.collect()}))
    (train, test), again = parts[0], parts[1]
    assert not train & test
    assert train | test == set(range(5000))
    assert (train, test) == again
    assert 800 < len(test) < 1200


@pytest.mark.parametrize("regions", [70, 1000])
def test_any_number_of_categories_can_be_learned(spark, regions):
    # made-up members whose charge depends on smoking alone
    rows = spark.range(4 * regions).selectExpr(
        "id AS policy_id", "cast(20 + id % 40 AS double) AS age", "25D AS bmi", "0D AS children", "'male' AS sex",
        "if(id % 3 = 0, 'yes', 'no') AS smoker", f"concat('region ', id % {regions}) AS region",
        "if(id % 3 = 0, 30000D, 8000D) AS label",
    )
    scored = rows.join(model.predict(model.fit_charge_model(rows, max_iter=3), rows), "policy_id")
    assert model.r_squared(scored).first()["r2"] >= 0.70


def test_deviations_of_staged_charges(spark, sf01):
    valid = staging.valid_rows(spark, sf01)
    scored = models.score_staged_members(spark, sf01)
    middle = valid.agg(F.median(F.col("charges_d").cast("double"))).first()[0]
    off = scored.agg(F.sum(F.abs("deviation")), F.sum(F.abs(F.col("charges_d") - middle)), F.count("expected_charge")).first()
    assert off[0] <= off[1] / 2 and off[2] == valid.count()
