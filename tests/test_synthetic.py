"""Tests that synthetic data follows the expected distributions and is deterministic for a given seed."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyward.plans.monitoring.daily import monitor_rolling_volume
from tallyward.plans.synthetic import generators, planting, trials
from tallyward.schemas import OCCUPATIONS, TRANSACTION_TYPES, TRANSACTIONS
from tallyward.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_tuples,
    make_txn,
    make_user,
    values,
    write_tables,
)


def assert_mean(samples, expected):
    assert abs(samples.mean() - expected) < 5 * samples.std() / np.sqrt(len(samples))


def assert_uniform(samples, low, high):
    assert samples.between(low, high).all()
    assert_mean(samples, (low + high) / 2)


def test_users_have_sequential_ids_and_uniformly_distributed_attributes(
    spark, larger_dir
):
    users_pdf = generators.synth_users(spark, larger_dir).toArrow().to_pandas()
    assert sorted(users_pdf["user_id"]) == [
        f"U{number:04d}" for number in range(1, 1_501)
    ]
    assert users_pdf.notna().all(axis=None) and users_pdf["last_name"].nunique() > 500
    assert set(users_pdf["user_age"]) == set(range(18, 76))
    assert_uniform(users_pdf["user_age"], 18, 75)
    assert_uniform(users_pdf["user_income"].astype(float), 25_000, 180_000)
    for occupation in OCCUPATIONS:
        assert_mean(users_pdf["occupation"] == occupation, 1 / 3)


def test_transactions_are_mostly_small_and_uniformly_distributed_over_time(
    spark, larger_dir
):
    txns_pdf = generators.synth_transactions(spark, larger_dir).toArrow().to_pandas()
    amounts = txns_pdf["txn_amount"].astype(float)
    txns_per_user = txns_pdf["user_id"].value_counts()
    assert (
        txns_pdf.notna().all(axis=None)
        and txns_pdf["txn_id"].is_unique
        and len(txns_per_user) == 1_500
    )
    assert_uniform(txns_per_user, 10, 20)
    assert_uniform(
        (txns_pdf["txn_timestamp"] - datetime(2026, 4, 1)) / timedelta(days=1), 0, 60
    )
    assert_mean(amounts > 1_200, 0.1)
    assert_uniform(amounts[amounts <= 1_200], 5, 1_200)
    assert_uniform(amounts[amounts > 1_200], 2_500, 9_500)
    for txn_type in TRANSACTION_TYPES:
        assert_mean(txns_pdf["transaction_type"] == txn_type, 1 / 6)


def test_generated_data_depends_on_seed_but_not_partitioning(spark):
    users_df = generators.generate_synthetic_users(spark, 30)
    baseline = collect_sorted_tuples(
        generators.generate_synthetic_transactions(users_df)
    )
    assert (
        collect_sorted_tuples(
            generators.generate_synthetic_transactions(users_df.repartition(7))
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(
            generators.generate_synthetic_transactions(users_df, seed=1)
        )
        != baseline
    )


def test_shuffle_transactions_returns_reproducible_random_permutation(
    spark, request, sample_dir
):
    shuffled = generators.shuffle_transactions(spark, sample_dir).toArrow()
    shuffled_pdf = shuffled.to_pandas()
    assert values(shuffled, "row_no") == list(range(1, len(shuffled_pdf) + 1))
    assert_same_rows(
        shuffled.drop("row_no"), read_table(spark, sample_dir, TRANSACTIONS)
    )
    for column in ("txn_timestamp", "txn_id", "user_id"):
        assert abs(
            shuffled_pdf["row_no"].corr(shuffled_pdf[column].rank())
        ) < 5 / np.sqrt(len(shuffled_pdf))
    assert collect_sorted_tuples(
        generators.shuffle_transactions(spark, sample_dir, seed=1)
    ) != collect_sorted_tuples(shuffled)
    request.getfixturevalue("many_tasks")
    assert_same_rows(generators.shuffle_transactions(spark, sample_dir), shuffled)


def test_rolling_sums_of_injected_records_include_existing_history(
    spark, at_scale, awkward_dir, target, warehouse
):
    injected = collect_sorted_tuples(
        planting.plant_test_records(spark, awkward_dir, target=target)
    )
    history = collect_sorted_tuples(
        warehouse.read(planting.PLANTED_HISTORY),
        "user_id",
        "txn_timestamp",
        "txn_id",
        "txn_amount",
    )
    assert [row[:2] for row in injected] == sorted(
        [("", 8), *[(u, n) for u in ("", " u1", "U1") for n in range(8)]]
    )
    assert len({row[2] for row in history}) == len(history) == 425
    for (
        user_id,
        record_no,
        txn_id,
        amount,
        txn_type,
        timestamp,
        rolling_sum,
    ) in injected:
        window = [
            row
            for row in history
            if row[0] == user_id and row[1] > timestamp - timedelta(days=30)
        ]
        assert rolling_sum == sum(
            row[3] for row in window if row[1:3] <= (timestamp, txn_id)
        )
        if record_no < 8:
            assert txn_type == "transfer" and 1_400 <= amount <= 2_200
            assert (timestamp - datetime(2026, 5, 1)) / timedelta(
                hours=1
            ) - 48 * record_no in range(13)


def test_generated_ids_for_custom_records_do_not_collide_with_history(spark, tmp_path):
    timestamp = datetime(2026, 5, 2)
    data_dir = write_tables(
        tmp_path,
        bank_users=[make_user()],
        bank_transactions=[make_txn("TEST1-taken", 3, timestamp)],
    )
    record = {
        "user_id": "u",
        "txn_amount": Decimal(4),
        "transaction_type": None,
        "txn_timestamp": timestamp,
    }
    (injected,) = planting.plant_test_records(
        spark, data_dir, burst_users=0, records=[record]
    ).collect()
    assert injected.txn_id.startswith("TEST2-") and injected.rolling_30d_sum == 7


def test_synthetic_bank_satisfies_constraints_and_triggers_alerts(spark, target):
    assert values(planting.synth_bank(spark, target, size=10), "violating") == [0, 0]
    assert {"U0001", "U0002", "U0003"} <= set(
        values(monitor_rolling_volume(spark, target), "user_id")
    )
    with pytest.raises(FileExistsError):
        planting.synth_bank(spark, target)


def test_custom_record_keeps_explicit_id_and_is_evaluated_against_given_rule(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, bank_users=[make_user()], bank_transactions=[make_txn("taken", 1)]
    )
    unique_record, duplicate_record = (
        {"txn_id": txn_id, "user_id": "u", **planting.LARGE_WITHDRAWAL}
        for txn_id in ("mine", "taken")
    )
    result_df = planting.plant_test_records(
        spark, data_dir, burst_users=0, records=[unique_record], rule="large_single_txn"
    )
    assert collect_sorted_tuples(
        result_df, "txn_id", "feature_value", "is_flagged"
    ) == [("mine", 7_500, True)]
    with pytest.raises(ValueError, match="no other transaction has"):
        planting.plant_test_records(spark, data_dir, records=[duplicate_record])


def test_trial_run_matches_reference_and_reports_unflagged_test_records(
    spark, empty_dir, target, warehouse
):
    small_txn = {
        **trials.TEST_RECORDS[0],
        "txn_id": "SMALL",
        "txn_amount": 1,
        "txn_timestamp": datetime(2020, 1, 1),
    }
    trial_df = trials.rule_trial_run(
        spark,
        empty_dir,
        records=[*trials.TEST_RECORDS, small_txn],
        size=60,
        per_user=20,
        target=target,
    )
    rows = collect_sorted_tuples(
        trial_df,
        "user_id",
        "txn_timestamp",
        "txn_id",
        "txn_amount",
        "origin",
        "large_alert",
        "volume_alert",
    )
    assert set(Counter(row[0] for row in rows if row[4] == "random").values()) == set(
        range(15, 26)
    )
    assert Counter(row[4] for row in rows if row[4] != "random") == {
        "burst": 24,
        "caller": 2,
    }
    for index, (user_id, timestamp, _, amount, _, *flags) in enumerate(rows):
        window = [
            row[3]
            for row in rows[: index + 1]
            if row[0] == user_id and row[1] > timestamp - timedelta(days=30)
        ]
        assert flags == [amount >= 5_000, sum(window) >= 10_000]
    assert warehouse.current().notes["trial"] == {
        "loaded": {"bank_users": 60, TRANSACTIONS: len(rows)},
        "flagged": {
            "large": sum(row[5] for row in rows),
            "volume": sum(row[6] for row in rows),
        },
        "uncaught": ["SMALL"],
    }


def test_trial_run_fails_on_constraint_violation(spark, empty_dir):
    with pytest.raises(ValueError, match="break a constraint"):
        trials.rule_trial_run(
            spark, empty_dir, records=[{**trials.TEST_RECORDS[0], "user_id": "nobody"}]
        )
