"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from tallyward.plans.credit import estimates
from tallyward.plans.credit.duckdb_sql import CUSTOMER_FEATURES
from tallyward.plans.credit.exploration import installments_preview
from tallyward.plans.monitoring import activity
from tests.support import (
    run_duckdb,
    collect_sorted_tuples,
    make_txn,
    values,
    write_tables,
)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, amounts, quantile):
    assert estimate in amounts
    assert (
        sum(amount < estimate for amount in amounts)
        <= (quantile + 0.001) * len(amounts) + 1
    )
    assert (
        sum(amount <= estimate for amount in amounts)
        >= (quantile - 0.001) * len(amounts) - 1
    )


def test_credit_percentiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    sql = "SELECT name_income_type, credit_amount FROM application_train WHERE credit_amount IS NOT NULL"
    for group, amount in collect_sorted_tuples(run_duckdb(data_dir, sql)):
        groups[group].append(amount)
    actual = collect_sorted_tuples(estimates.approx_credit_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (g, pct, len(groups[g])) for g in groups for pct in (25, 50, 75, 95, 99)
    ]
    for group, pct, _, estimate in actual:
        assert_near_rank(estimate, groups[group], pct / 100)


@pytest.mark.parametrize("data_dir", ["larger_dir", "awkward_dir"], indirect=True)
def test_late_payers_are_exact_given_the_cutoff(spark, data_dir):
    actual = estimates.approx_late_payers(spark, data_dir).toArrow()
    (cutoff,) = set(values(actual, "cutoff"))
    features = run_duckdb(
        data_dir, f"{CUSTOMER_FEATURES} WHERE credit_amount IS NOT NULL"
    )
    assert_near_rank(cutoff, values(features, "credit_amount"), 0.75)
    applicants = collect_sorted_tuples(
        features, "customer_id", "credit_amount", "avg_payment_delay"
    )
    expected = [row for row in applicants if row[1] > cutoff and (row[2] or 0) > 30]
    assert (
        collect_sorted_tuples(actual, "customer_id", "credit_amount", "avg_days_late")
        == expected
    )


def test_active_user_counts_are_within_tolerance(spark, data_dir, target, warehouse):
    users_by_day = defaultdict(list)
    for day, user_id in collect_sorted_tuples(
        run_duckdb(
            data_dir, "SELECT txn_timestamp::DATE, user_id FROM bank_transactions"
        )
    ):
        users_by_day[day].append(user_id)

    def approx_user_count(end_date, days):
        users = {
            user_id
            for offset in range(days)
            for user_id in users_by_day.get(end_date - timedelta(days=offset), [])
        }
        return pytest.approx(len(users), rel=0.05, abs=2)

    actual = collect_sorted_tuples(
        activity.approx_active_users(spark, data_dir, target=target)
    )
    assert actual == [
        (day, len(users), approx_user_count(day, 1), approx_user_count(day, 30))
        for day, users in users_by_day.items()
    ]
    sketches_df = warehouse.read(activity.DAILY_SKETCHES)
    assert activity.estimate_active_users(
        sketches_df, date(2026, 3, 2), date(2026, 3, 9)
    ) == approx_user_count(date(2026, 3, 9), 8)


@pytest.mark.parametrize(
    "arrange", [list, reversed, lambda ids: Random(0).sample(ids, len(ids))]
)
def test_finds_heavy_hitters_when_users_exceed_sketch_capacity(
    spark, many_tasks, tmp_path, arrange
):
    txn_counts = {"hot": 30_000, "at_share": 500, "under_bound": 399}
    user_ids = [
        *Counter(txn_counts).elements(),
        *map(str, range(100_000 - sum(txn_counts.values()))),
    ]
    rows = [
        make_txn(str(index), 1, user_id=user_id)
        for index, user_id in enumerate(arrange(user_ids))
    ]
    for batch in (rows[:50_000], rows[50_000:]):
        write_tables(tmp_path, bank_transactions=batch)
    expected = [
        (user_id, pytest.approx(txn_counts[user_id], abs=100), 100_000)
        for user_id in ("at_share", "hot")
    ]
    assert (
        collect_sorted_tuples(activity.approx_busiest_users(spark, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize(
    "job", [activity.approx_busiest_users, estimates.approx_late_payers]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_preview_is_subset_of_source_rows(spark, awkward_dir):
    source_rows = Counter(
        collect_sorted_tuples(run_duckdb(awkward_dir, "FROM installments_payments"))
    )
    preview_rows = Counter(
        collect_sorted_tuples(installments_preview(spark, awkward_dir, rows=50))
    )
    assert preview_rows.total() == 50 and preview_rows <= source_rows
    assert (
        Counter(collect_sorted_tuples(installments_preview(spark, awkward_dir)))
        == source_rows
    )
