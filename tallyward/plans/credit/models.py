"""Logistic regression models of default risk, trained on staged per-applicant features."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.numbers import finite, coalesce_zero, safe_ratio
from tallyward.operators.regression import fit_logistic
from tallyward.plans.credit.features import (
    CUSTOMER_KEY,
    INSTABILITY_WEIGHTS,
    read_applicant_features,
    read_instability_scores,
)
from tallyward.schemas import BIGINT, DOUBLE, TEXT, struct_of
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

log = logging.getLogger(__name__)

RISK_MODEL = "default_risk_model"
RISK_SCORES = "default_risk_scores"
# Hold out one in this many labelled applicants, by ID, so the train/holdout split is stable across runs.
HOLDOUT_MODULUS = 5
# L2 penalty on standardised coefficients. It is fixed for the whole dataset, so its effect shrinks with more rows.
RISK_REGULARIZATION = 10.0


def _is_labelled() -> Column:
    return F.col("target").isin(0, 1)


def fit_instability_weights(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Fit the instability score's weights to observed defaults. Return no rows unless both classes are present.

    Features are not scaled, so the coefficients are comparable to ``INSTABILITY_WEIGHTS``. The objective is the
    summed logistic loss plus ``penalty`` times half the sum of squared weights.
    """
    labelled_df = (
        read_instability_scores(spark, data_dir)
        .filter(_is_labelled())
        .select("target", *INSTABILITY_WEIGHTS)
    )
    labelled_df = stage(labelled_df, "instability")
    coefficients = fit_logistic(
        labelled_df, "target", list(INSTABILITY_WEIGHTS), penalty
    )
    customer_count = labelled_df.count()
    rows = [
        dict(term=term, coefficient=value, customers=customer_count)
        for term, value in coefficients.items()
    ]
    return create_literal_df(
        spark, rows, struct_of(term=TEXT, coefficient=DOUBLE, customers=BIGINT)
    )


def build_risk_inputs(features_df: DataFrame) -> DataFrame:
    """Return each applicant's ID, label, data split and an ``inputs`` struct of model features, null if missing."""
    # Like log, asinh limits the influence of outliers on the scale, but it also accepts zero and negative values.
    inputs = {
        "external_score": F.col("external_score"),
        "age_years": F.col("age_years"),
        "years_employed": F.asinh("years_employed"),
        "credit": F.asinh("credit_amount"),
        "credit_to_income": F.asinh("credit_amount") - F.asinh("income_amount"),
        "refused_share": safe_ratio(F.col("refused_count"), F.col("previous_count")),
        "active_count": F.asinh(coalesce_zero("active_count")),
        "prolongations": F.asinh("total_prolongations"),
        "payment_delay": F.col("avg_payment_delay"),
    }
    split = F.when(
        _is_labelled(),
        F.when(F.col(CUSTOMER_KEY) % HOLDOUT_MODULUS == 0, "holdout").otherwise(
            "train"
        ),
    )
    return features_df.select(
        CUSTOMER_KEY,
        "target",
        split.otherwise("unlabelled").alias("data_split"),
        F.struct(*[finite(value).alias(name) for name, value in inputs.items()]).alias(
            "inputs"
        ),
    )


def _with_features(applicants: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    imputed_columns = [
        F.coalesce(F.col("inputs")[name], F.lit(value))
        for name, value in fill_values.items()
    ]
    return applicants.withColumn("features", array_to_vector(F.array(*imputed_columns)))


def train_risk_model(release: Release, applicants: DataFrame) -> None:
    """Fit a model on the training split from ``build_risk_inputs`` and save it with the release.

    Missing inputs are imputed with their training means. Unless both classes are present, no classifier can be
    fitted and the model falls back to the training default rate.
    """
    train_df = applicants.filter(F.col("data_split") == "train")
    feature_names = applicants.schema["inputs"].dataType.names
    mean_exprs = [coalesce_zero(F.avg(F.col("inputs")[name])) for name in feature_names]
    row_count, default_rate, *means = train_df.agg(
        F.count("*"), coalesce_zero(F.avg("target")), *mean_exprs
    ).first()
    metadata = {
        "fill_values": dict(zip(feature_names, means)),
        "default_share": default_rate,
        "path": None,
    }
    if 0 < default_rate < 1:
        metadata["path"] = f"{release.root}/{RISK_MODEL}/{uuid.uuid4().hex}"
        estimator = LogisticRegression(
            labelCol="target", regParam=RISK_REGULARIZATION / row_count
        )
        estimator.fit(_with_features(train_df, metadata["fill_values"])).save(
            metadata["path"]
        )
    release.notes[RISK_MODEL] = metadata


def score_applicants(release: Release, applicants: DataFrame) -> DataFrame:
    """Load the release's model and add ``default_probability`` to the output of ``build_risk_inputs``."""
    metadata = release.notes[RISK_MODEL]
    if metadata["path"] is None:
        return applicants.withColumn(
            "default_probability", F.lit(metadata["default_share"])
        )
    predictions = LogisticRegressionModel.load(metadata["path"]).transform(
        _with_features(applicants, metadata["fill_values"])
    )
    return predictions.select(
        *applicants.columns,
        vector_to_array("probability")[1].alias("default_probability"),
    )


def holdout_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout split, or ``None`` if it does not contain both classes."""
    holdout_df = scored_df.filter(F.col("data_split") == "holdout")
    if not holdout_df.agg(F.min("target") < F.max("target")).first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="default_probability", labelCol="target"
    ).evaluate(holdout_df)


def default_risk_model(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Train and publish a default risk model, evaluate it on the holdout split, and score every applicant."""
    applicants = stage(
        build_risk_inputs(read_applicant_features(spark, data_dir)), "applicants"
    )
    with Warehouse(spark, target).publish() as release:
        train_risk_model(release, applicants)
        release.replace(
            RISK_SCORES, score_applicants(release, applicants).drop("inputs")
        )
        release.notes[RISK_MODEL]["holdout_auc"] = auc = holdout_auc(
            release.read(RISK_SCORES)
        )
    log.info("Area under the ROC curve on held-out applicants: %s", auc)
    return release.read(RISK_SCORES).drop("target")
