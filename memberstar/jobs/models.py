"""Learned analyses of the annual charge: a charge model and a learned ranking of cost drivers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.jobs import staging
from memberstar.operators import model
from memberstar.session import checkpoint_dir, new_run_id, output_root
from memberstar.sources.tables import read_table


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete priced policies with their holder's attributes, checkpointed once.

    Fitting reads its input several times (category indexing, the first
    boosting pass, scoring, counts); the reliable checkpoint lets each read
    start from the joined rows rather than joining the four tables again, and
    survives lost executors.
    """
    checkpoint_dir(spark)
    return model.training_rows(
        read_table(spark, data_dir, "insurance_policy", ["policy_id", "person_id"]),
        read_table(spark, data_dir, "policy_charge", ["policy_id", "annual_charge"]),
        read_table(spark, data_dir, "person", ["person_id", "age", "sex", "children", "region"]),
        read_table(spark, data_dir, "health_profile", ["person_id", "bmi", "smoker"]),
    ).checkpoint(eager=True)


def _save_charge_model(rows: DataFrame) -> str:
    """Fit the charge model on ``rows`` and save it; the folder it is in."""
    path = f"{output_root(rows.sparkSession)}/models/charge_model/{new_run_id()}"
    model.fit_charge_model(rows).write().save(path)
    return path


def charge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a charge model on all complete priced policies; each policy's predicted charge."""
    rows = _training_rows(spark, data_dir)
    return model.predict(PipelineModel.load(_save_charge_model(rows)), rows)


def score_staged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each valid staged charge lies from what the saved charge model expects, to find wrong charges.

    The model learns from the core tables alone. A category that no core person
    has counts as unseen and still gets an expected charge.
    """
    saved = PipelineModel.load(_save_charge_model(_training_rows(spark, data_dir)))
    return model.charge_deviations(saved, staging.valid_rows(spark, data_dir))


def charge_model_holdout(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Accuracy of the charge model on policies it did not see: R^2 on a seeded, hash-chosen held-out share."""
    rows = _training_rows(spark, data_dir)
    train, test = model.holdout_split(rows, test_share, seed)
    fitted = model.fit_charge_model(train)
    scored = {name: model.r_squared(fitted.transform(part)).first()["r2"] for name, part in (("train", train), ("test", test))}
    counts = {name: part.count() for name, part in (("train", train), ("test", test))}
    return spark.createDataFrame(
        [(counts["train"], counts["test"], scored["train"], scored["test"])],
        "train_rows bigint, test_rows bigint, train_r2 double, test_r2 double",
    )


def cost_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes ranked by how much a random forest of the charge relies on them (importances sum to 1)."""
    importances = model.attribute_importance(_training_rows(spark, data_dir))
    table = spark.createDataFrame(importances, "attribute string, importance double")
    return table.withColumn("driver_rank", F.rank().over(Window.orderBy(F.desc("importance"))).cast("int"))
