"""Test trained models against reference implementations, holdout data and synthetic cases."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyward.operators.regression import fit_logistic
from tallyward.plans.credit import models
from tallyward.plans.credit.duckdb_sql import CUSTOMER_FEATURES
from tallyward.plans.credit.features import INSTABILITY_WEIGHTS
from tallyward.plans.monitoring import anomalies
from tallyward.plans.monitoring.duckdb_sql import ALL_RULE_ALERTS
from tallyward.plans.monitoring.peer_groups import user_peer_groups
from tallyward.schemas import CREDIT_TABLES
from tallyward.sources.tables import read_bank_tables
from tallyward.staging import stage
from tests.support import (
    at,
    run_duckdb,
    collect_sorted_tuples,
    make_txn,
    make_user,
    values,
    write_tables,
)

SIMPLE_FEATURES_SQL = """
SELECT customer_id, target, external_score, age_years,
       (SELECT count(*) FROM bureau WHERE bureau.customer_id = a.customer_id AND is_active) AS active,
       (SELECT avg(paid_day - due_day) FROM installments_payments AS p WHERE p.customer_id = a.customer_id) AS delay
FROM application_train AS a
"""


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def fit_logistic_newton(features, labels, penalty):
    x = with_intercept(features)
    y = labels.to_numpy(float)
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )
    return weights


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores)
    defaulted = np.asarray(labels) == 1
    return (np.sign(scores[defaulted, None] - scores[~defaulted]).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_instability_weights_minimize_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_pdf = run_duckdb(
        data_dir, f"{CUSTOMER_FEATURES} WHERE target IN (0, 1)"
    ).to_pandas()
    weights = fit_logistic_newton(
        labelled_pdf[list(INSTABILITY_WEIGHTS)].fillna(0),
        labelled_pdf["target"],
        penalty=1,
    )
    terms = sorted(zip(["intercept", *INSTABILITY_WEIGHTS], weights))
    expected = [
        (term, pytest.approx(weight, rel=1e-4, abs=1e-7), len(labelled_pdf))
        for term, weight in terms
    ]
    assert (
        collect_sorted_tuples(models.fit_instability_weights(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("outcome", [0, 1])
def test_logistic_fit_converges_with_extreme_outlier(spark, outcome):
    rng = np.random.default_rng(0)
    train_pdf = pd.DataFrame({"credits": rng.poisson(2, 2_000), "unused": 0.0})
    train_pdf["target"] = (
        rng.random(2_000) < 1 / (1 + np.exp(2 - 0.4 * train_pdf["credits"]))
    ).astype(int)
    train_pdf.loc[0, ["credits", "target"]] = 10**6, outcome
    expected = fit_logistic_newton(
        train_pdf[["credits", "unused"]], train_pdf["target"], penalty=1
    )
    weights = fit_logistic(
        spark.createDataFrame(pa.table(train_pdf)),
        "target",
        ["credits", "unused"],
        penalty=1,
    )
    assert list(weights.values()) == pytest.approx(expected, rel=1e-4, abs=1e-7)


def test_risk_model_matches_baseline_auc_on_holdout(
    spark, larger_dir, target, warehouse
):
    scores_pdf = (
        models.default_risk_model(spark, larger_dir, target=target)
        .toArrow()
        .to_pandas()
    )
    applicants_pdf = (
        run_duckdb(larger_dir, SIMPLE_FEATURES_SQL)
        .to_pandas()
        .merge(scores_pdf, validate="one_to_one")
    )
    train_pdf, holdout_pdf = (
        applicants_pdf[applicants_pdf["data_split"] == split]
        for split in ("train", "holdout")
    )
    feature_cols = ["external_score", "age_years", "active", "delay"]
    weights = fit_logistic_newton(
        train_pdf[feature_cols].fillna(train_pdf[feature_cols].mean()),
        train_pdf["target"],
        penalty=0,
    )
    baseline_auc = compute_roc_auc(
        with_intercept(holdout_pdf[feature_cols].fillna(train_pdf[feature_cols].mean()))
        @ weights,
        holdout_pdf["target"],
    )
    model_auc = compute_roc_auc(
        holdout_pdf["default_probability"], holdout_pdf["target"]
    )
    assert model_auc >= baseline_auc - 0.01 - 0.3 / np.sqrt(holdout_pdf["target"].sum())
    assert warehouse.current().notes[models.RISK_MODEL]["holdout_auc"] == pytest.approx(
        model_auc, abs=0.001
    )
    assert train_pdf["default_probability"].mean() == pytest.approx(
        train_pdf["target"].mean(), abs=0.001
    )


def test_scores_all_applicants_despite_missing_values(spark, awkward_dir):
    labels = dict(
        collect_sorted_tuples(
            run_duckdb(awkward_dir, "SELECT customer_id, target FROM application_train")
        )
    )
    scored_rows = collect_sorted_tuples(models.default_risk_model(spark, awkward_dir))
    assert [row[0] for row in scored_rows] == list(labels)
    for customer_id, split, probability in scored_rows:
        assert split == (
            "unlabelled"
            if labels[customer_id] not in (0, 1)
            else "train" if customer_id % 5 else "holdout"
        )
        assert 0 <= probability <= 1


def test_single_class_labels_yield_no_weights_and_constant_predictions(spark, tmp_path):
    applicants = [(customer_id, 0, *[None] * 7) for customer_id in range(6)]
    data_dir = write_tables(
        tmp_path,
        **{**dict.fromkeys(CREDIT_TABLES, ()), "application_train": applicants},
    )
    assert models.fit_instability_weights(spark, data_dir).count() == 0
    assert (
        values(models.default_risk_model(spark, data_dir), "default_probability")
        == [0.0] * 6
    )


def test_peer_groups_have_low_inertia_and_match_nearest_centroid(spark, larger_dir):
    users_pdf = (
        user_peer_groups(spark, larger_dir).toArrow().to_pandas().sort_values("user_id")
    )
    sql = """SELECT count(*), avg(txn_amount), avg(if(transaction_type = 'withdrawal', 1, 0))
             FROM bank_transactions GROUP BY user_id ORDER BY user_id"""
    features = run_duckdb(larger_dir, sql).to_pandas().to_numpy()
    assert users_pdf[
        ["txn_count", "mean_amount", "withdrawal_share"]
    ].to_numpy() == pytest.approx(features)
    points = np.column_stack(
        [np.log(features[:, 0]), np.log1p(abs(features[:, 1])), features[:, 2]]
    )
    points, groups = (points - points.mean(0)) / points.std(0), users_pdf[
        "peer_group"
    ].to_numpy()
    assert set(groups) == set(range(8))
    squared_distances = (
        (points[:, None] - [points[groups == group].mean(0) for group in range(8)]) ** 2
    ).sum(2)
    assert (squared_distances.argmin(1) == groups).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(groups)), groups].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize("size", [0, 1, 5])
def test_users_with_identical_features_share_peer_group(spark, tmp_path, size):
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[
            make_txn(f"t{n}", 0.1, user_id=f"u{n}") for n in range(size)
        ],
    )
    assert values(user_peer_groups(spark, data_dir), "peer_group") == [0] * size


def test_unflagged_anomalies_rank_first(spark, tmp_path):
    rng = Random(0)
    users = [
        make_user(f"u{n}", rng.randint(25, 60), rng.randint(40_000, 90_000))
        for n in range(50)
    ]
    normal_txns = [
        make_txn(
            f"t{n}", rng.randint(15, 60), at(days=rng.uniform(0, 60)), f"u{n % 50}"
        )
        for n in range(1_000)
    ]
    anomalous_txns = [
        make_txn(f"odd{n}", 3_000, at(days=61), f"u{n}") for n in range(3)
    ] + [make_txn("flagged", 6_000, user_id="u9")]
    data_dir = write_tables(
        tmp_path, bank_users=users, bank_transactions=normal_txns + anomalous_txns
    )
    ranked_rows = collect_sorted_tuples(
        anomalies.transaction_anomaly_model(spark, data_dir),
        "rank_no",
        "txn_id",
        "main_reason",
    )
    unflagged_ids = {row[0] for row in normal_txns + anomalous_txns} - set(
        values(run_duckdb(data_dir, ALL_RULE_ALERTS), "txn_id")
    )
    assert {row[1] for row in ranked_rows} == unflagged_ids
    assert [row[0] for row in ranked_rows] == list(range(1, len(unflagged_ids) + 1))
    assert {row[1] for row in ranked_rows[:3]} == {"odd0", "odd1", "odd2"}
    assert all(row[2].startswith("amount") for row in ranked_rows[:3])
    assert "flagged" not in [row[1] for row in ranked_rows]


def test_many_tied_anomalies_all_rank_above_normal_transactions(spark, tmp_path):
    transactions = [
        make_txn(f"t{n}", 3_000 if n < 20 else 15 + n % 40, user_id=f"u{n}")
        for n in range(1_000)
    ]
    data_dir = write_tables(
        tmp_path,
        bank_users=[make_user(f"u{n}") for n in range(1_000)],
        bank_transactions=transactions,
    )
    ranked_rows = collect_sorted_tuples(
        anomalies.transaction_anomaly_model(spark, data_dir),
        "rank_no",
        "txn_amount",
        "is_unusual",
    )
    assert len(ranked_rows) == 1_000
    assert [row for row in ranked_rows if row[2]] == [
        (rank, 3_000, True) for rank in range(1, 21)
    ]


def test_anomaly_score_equals_squared_mahalanobis_distance(spark, awkward_dir):
    features_df = stage(
        anomalies.build_unflagged_features(*read_bank_tables(spark, awkward_dir)),
        "traits",
    )
    features_pdf = (
        features_df.toArrow()
        .sort_by("txn_id")
        .drop(list(anomalies.OUTPUT_COLUMNS))
        .to_pandas()
    )
    deviations = (features_pdf - features_pdf.mean()).fillna(0).to_numpy()
    covariance = np.cov(deviations.T, bias=True) + anomalies.VARIANCE_FLOOR * np.eye(
        deviations.shape[1]
    )
    scored_rows = collect_sorted_tuples(
        anomalies.BaselineStatistics.fit(features_df).score(features_df),
        "txn_id",
        "anomaly_score",
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        (deviations @ np.linalg.inv(covariance) * deviations).sum(1)
    )


def test_anomaly_model_handles_edge_cases_and_excludes_rule_alerts(
    spark, awkward_dir, empty_dir
):
    result = anomalies.transaction_anomaly_model(
        spark, awkward_dir, normal_share=0.5
    ).toArrow()
    assert result.num_rows and np.isfinite(values(result, "anomaly_score")).all()
    assert not set(values(result, "txn_id")) & set(
        values(run_duckdb(awkward_dir, ALL_RULE_ALERTS), "txn_id")
    )
    assert anomalies.transaction_anomaly_model(spark, empty_dir).count() == 0
