"""Test review, tuning and data quality jobs on small synthetic datasets against hand-calculated results."""

import pytest

from tallyward.plans.loading import quality
from tallyward.plans.monitoring import review, tuning
from tallyward.schemas import SCHEMAS
from tests.support import (
    at,
    money,
    collect_sorted_tuples,
    make_txn,
    make_user,
    write_tables,
)


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write bank tables that cover the boundaries of the 30-day rolling window.

    User ``tie`` reaches 10,000 with two transactions at the same timestamp, ``edge`` reaches it just
    inside the window, and ``late`` misses it because its second transaction falls just outside.
    """
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        bank_users=[
            make_user("tie"),
            make_user("edge", income=None, occupation=None),
            make_user("late", income=16_000),
            make_user("fast"),
        ],
        bank_transactions=[
            make_txn("tie1", 5_000, at(), "tie"),
            make_txn("tie2", 5_000, at(), "tie"),
            make_txn("edge1", 6_000, at(), "edge", None),
            make_txn("edge2", 4_000, at(days=30, micros=-1), "edge", None),
            make_txn("late1", 6_000, at(), "late"),
            make_txn("late2", 4_000, at(days=30), "late"),
            *[
                make_txn(f"fast{n}", 1, at(hours=hour), "fast")
                for n, hour in enumerate([0, 1, 1, 1, 24, 24, 24.5, 25])
            ],
            make_txn("orphan", 99_999, at(), "stranger"),
        ],
    )


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory):
    users = [
        (1, at(), "a", "A", "B", "18", "9999999999.994", None),
        (1, at(), "a", "A", "B", "18", "9999999999.994", None),
        (2, at(), "a", "", None, "17", "9999999999.995", "Retired"),
        (3, at(), None, "x" * 50, "x" * 51, "2147483648", None, "retired"),
        (4, at(), "A", "A", "B", "18.0", "", None),
    ]
    transactions = [
        (1, 1, at(), "t", "u", "-0.004", None, "2026-02-28 23:59:59"),
        (2, 1, at(), "t ", "U", "-0.005", None, "2026-02-29 00:00:00"),
        (2, 1, at(), "t ", "U", "-0.005", None, "2026-02-29 00:00:00"),
        (3, 1, at(), "", None, "1", None, None),
    ]
    tables = dict(
        user_uploads=users,
        txn_uploads=transactions,
        bank_users=[make_user()],
        bureau=[(1, 7, None, None, None)],
    )
    return write_tables(
        tmp_path_factory.mktemp("uploads"), **{**dict.fromkeys(SCHEMAS, ()), **tables}
    )


def test_any_window_volume_flags_all_contributing_transactions(spark, bank_dir):
    flagged_rows = collect_sorted_tuples(
        review.any_window_volume(spark, bank_dir), "txn_id", "peak_30d_sum"
    )
    assert flagged_rows == [
        (txn_id, 10_000) for txn_id in ("edge1", "edge2", "tie1", "tie2")
    ]


def test_velocity_window_includes_timestamp_ties_and_excludes_24_hour_boundary(
    spark, bank_dir
):
    assert collect_sorted_tuples(review.velocity_users(spark, bank_dir)) == [
        ("fast", at(hours=24), 6, at(hours=24.5))
    ]


def test_tied_users_are_flagged_together_or_not_at_all(spark, bank_dir):
    assert collect_sorted_tuples(
        tuning.calibrate_threshold(spark, bank_dir, budgets_pct=(24, 25, 50))
    ) == [
        (24, 0, money("10000.01"), 0, 0),
        (25, 1, money("10000.01"), 0, 0),
        (50, 2, money("6000.01"), 2, 2),
    ]


def test_rules_can_share_a_user_without_sharing_a_transaction(spark, bank_dir):
    overlap_rows = collect_sorted_tuples(tuning.rule_overlap(spark, bank_dir))
    assert len(overlap_rows) == 28
    assert [row for row in overlap_rows if row[3]] == [
        ("income_ratio", "income_ratio", 1, 1),
        ("income_ratio", "large_single_txn", 1, 1),
        ("large_single_txn", "large_single_txn", 4, 3),
        ("large_single_txn", "rolling_volume", 1, 2),
        ("rolling_volume", "rolling_volume", 2, 2),
        ("velocity", "velocity", 2, 1),
    ]


def test_alert_rate_treats_null_as_separate_segment(spark, bank_dir):
    assert collect_sorted_tuples(tuning.alert_rate_by_segment(spark, bank_dir)) == [
        (None, None, 2, 1, 1, 4_000, 50),
        ("employee", "purchase", 12, 1, 1, 5_000, 100 / 12),
    ]


def test_alert_cases_are_ranked_by_rule_count_then_amount_then_user_id(spark, bank_dir):
    cases = collect_sorted_tuples(
        review.alert_cases(spark, bank_dir),
        "case_no",
        "user_id",
        "rule_names",
        "flagged_amount",
    )
    assert cases == [
        (1, "edge", "large_single_txn,rolling_volume", 10_000),
        (2, "tie", "large_single_txn,rolling_volume", 10_000),
        (3, "late", "income_ratio,large_single_txn", 6_000),
        (4, "fast", "velocity", 2),
    ]


def test_primary_key_check_uses_exact_match_and_deduplicates_redelivered_rows(
    spark, uploads_dir
):
    assert collect_sorted_tuples(quality.check_primary_keys(spark, uploads_dir)) == [
        ("user_uploads", None, "missing", 1, 3, 3),
        ("user_uploads", "a", "duplicate", 2, 1, 2),
    ]


def test_column_constraints_at_boundary_values(spark, uploads_dir):
    assert collect_sorted_tuples(
        quality.check_column_constraints(spark, uploads_dir)
    ) == [
        ("txn_uploads", 2, "txn_amount", "negative", "-0.005"),
        ("txn_uploads", 3, "txn_timestamp", "missing", None),
        ("txn_uploads", 3, "user_id", "missing", None),
        ("user_uploads", 2, "last_name", "missing", None),
        ("user_uploads", 2, "occupation", "not_allowed", "Retired"),
        ("user_uploads", 2, "user_age", "under_age", "17"),
        ("user_uploads", 3, "user_id", "missing", None),
    ]


def test_declared_types_at_boundary_values(spark, uploads_dir):
    assert collect_sorted_tuples(
        quality.check_declared_types(spark, uploads_dir).drop("offered_value")
    ) == [
        ("txn_uploads", 2, "txn_timestamp", "malformed"),
        ("user_uploads", 2, "user_income", "overflow"),
        ("user_uploads", 3, "last_name", "too_long"),
        ("user_uploads", 3, "user_age", "overflow"),
        ("user_uploads", 4, "user_age", "malformed"),
        ("user_uploads", 4, "user_income", "malformed"),
    ]


def test_foreign_key_check_allows_nulls_and_counts_duplicate_orphan_rows(
    spark, uploads_dir
):
    violations = collect_sorted_tuples(quality.check_foreign_keys(spark, uploads_dir))
    assert violations == [
        ("bureau", "customer_id", "7", 1),
        ("txn_uploads", "user_id", "U", 2),
    ]
