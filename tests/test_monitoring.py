"""Test the target state of monitoring jobs after initial runs, reruns and failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.plans.loading.changes import cascade_delete_users
from tallyward.plans.monitoring import daily, incremental, review
from tallyward.plans.monitoring.rule_files import parse_rules
from tallyward.plans.monitoring.rules import profile_rules, rolling_volume
from tallyward.plans.monitoring.screening import (
    FLAGGED_AT,
    SOURCE_COLUMNS,
    find_alerts,
    find_combined_alerts,
)
from tallyward.plans.wrangling.profiling import query_tables
from tallyward.schemas import TRANSACTIONS, USERS
from tallyward.sources.columns import MissingColumnError
from tallyward.sources.tables import read_bank_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_tuples,
    make_txn,
    make_txn_change,
    make_user,
    make_user_change,
    values,
    write_tables,
)

ALERTS_TABLE = "high_value_monitored"


def write_bank_tables(data_dir, *amounts, **extra_tables):
    """Write bank tables for one user with one transaction per amount, on consecutive days."""
    transactions = [
        make_txn(f"t{day}", amount, at(days=day)) for day, amount in enumerate(amounts)
    ]
    return write_tables(
        data_dir,
        bank_transactions=transactions,
        bank_users=[make_user()],
        **extra_tables,
    )


def test_run_publishes_timestamped_alerts_and_counts(
    spark, tmp_path, target, warehouse
):
    daily.monitor_rolling_volume(
        spark,
        write_bank_tables(tmp_path, 6_000, 4_000, 1),
        target=target,
        flagged_at=at(days=9),
    )
    assert collect_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "txn_id", FLAGGED_AT
    ) == [("t1", at(days=9)), ("t2", at(days=9))]
    assert warehouse.current().notes["last_run"] == {
        "processed": 3,
        "flagged": {"rolling_volume": 2},
    }


@pytest.mark.parametrize("job", [daily.monitor_large_single, daily.all_rules_alerts])
def test_empty_input_preserves_alerts_and_unflagged_input_clears_them(
    spark, tmp_path, target, job
):
    assert values(
        job(spark, write_bank_tables(tmp_path / "first", 5_000), target=target),
        "txn_id",
    ) == ["t0"]
    assert values(
        job(spark, write_bank_tables(tmp_path / "none"), target=target), "txn_id"
    ) == ["t0"]
    assert (
        values(
            job(spark, write_bank_tables(tmp_path / "clean", 1), target=target),
            "txn_id",
        )
        == []
    )


def test_decimal_overflow_fails_run_and_preserves_alerts(
    spark, tmp_path, target, warehouse
):
    daily.monitor_rolling_volume(
        spark, write_bank_tables(tmp_path, 10_000), target=target
    )
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[make_txn(f"big{n}", 9_999_999_999) for n in range(101)],
    )
    with pytest.raises(Exception, match="does not fit decimal"):
        daily.monitor_rolling_volume(spark, data_dir, target=target)
    assert values(warehouse.read(ALERTS_TABLE), "txn_id") == ["t0"]
    assert (
        daily.monitor_rolling_volume(
            spark, data_dir, wide_sums=True, target=target
        ).count()
        == 102
    )


def test_each_custom_rule_writes_table_with_feature_column(
    spark, tmp_path, target, warehouse
):
    daily.monitor_custom_rules(
        spark, write_bank_tables(tmp_path, 600_000), target=target
    )
    feature_by_rule = {
        "large_withdrawal": "withdrawal_amount",
        "frequent_7d": "txn_count_7d",
    }
    for name, feature in {
        **feature_by_rule,
        "half_income": "amount_to_income_ratio",
    }.items():
        assert warehouse.read(f"{name}_alerts").columns == [
            *SOURCE_COLUMNS,
            feature,
            FLAGGED_AT,
        ]
    assert warehouse.current().notes["last_run"]["flagged"] == {
        **dict.fromkeys(feature_by_rule, 0),
        "half_income": 1,
    }


def test_rerun_keeps_one_audit_row_per_day(spark, tmp_path, target, warehouse):
    daily.monitor_daily_audit(
        spark, write_bank_tables(tmp_path / "first", 1), target=target
    )
    daily.monitor_daily_audit(
        spark, write_bank_tables(tmp_path / "mended", 10_000, 1), target=target
    )
    assert collect_sorted_tuples(warehouse.read(daily.AUDIT_LOG)) == [
        (at().date(), 1, 1, 1, 30, 10_000),
        (at(days=1).date(), 2, 2, 1, 30, 10_000),
    ]


@pytest.mark.parametrize(
    "job", [incremental.monitor_incremental, incremental.monitor_corrections]
)
def test_incremental_run_matches_full_run_and_is_idempotent(
    spark, awkward_dir, target, warehouse, job
):
    change_count = job(spark, awkward_dir, target=target).count()
    assert job(spark, awkward_dir, target=target).count() == 0
    assert warehouse.read(incremental.ALERT_CHANGES).count() >= change_count > 0
    assert (
        warehouse.read(incremental.ALERT_CHANGES).select("logged_at").distinct().count()
        == 1
    )
    full_run_df = find_alerts(
        warehouse.read(TRANSACTIONS),
        read_bank_tables(spark, awkward_dir)[1],
        rolling_volume(),
    )
    assert_same_rows(warehouse.read(ALERTS_TABLE).drop(FLAGGED_AT), full_run_df)


def test_incremental_run_after_daily_run_updates_timestamps_of_changed_alerts_only(
    spark, tmp_path, target, warehouse
):
    late_insert = make_txn_change(1, "insert", make_txn("late", 5, at(days=1.5)))
    data_dir = write_bank_tables(tmp_path, 9_000, 1_000, 1, bank_changes=[late_insert])
    daily.monitor_rolling_volume(spark, data_dir, target=target, flagged_at=at(days=5))
    incremental.monitor_incremental(
        spark, data_dir, target=target, flagged_at=at(days=6)
    )
    assert collect_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "txn_id", "rolling_30d_sum", FLAGGED_AT
    ) == [
        ("late", 10_005, at(days=6)),
        ("t1", 10_000, at(days=5)),
        ("t2", 10_006, at(days=6)),
    ]


@pytest.mark.parametrize(
    ("job", "change", "total"),
    [
        (
            incremental.monitor_incremental,
            make_txn_change(1, "insert", make_txn("new", 1_000, at(days=41))),
            10_000,
        ),
        (
            incremental.monitor_corrections,
            make_txn_change(1, "update", make_txn("near", 12_000, at(days=41))),
            12_000,
        ),
    ],
)
def test_incremental_run_prunes_unaffected_partitions(
    spark, tmp_path, target, warehouse, job, change, total
):
    transactions = [
        make_txn("before", 10_000),
        make_txn("near", 9_000, at(days=40)),
        make_txn("after", 10_000, at(days=80)),
    ]
    data_dir = write_tables(
        write_bank_tables(tmp_path, bank_changes=[]), bank_transactions=transactions
    )
    job(spark, data_dir, target=target)
    unaffected_files = [
        file
        for day in (at(), at(days=80))
        for file in Path(target).glob(f"*/*/day={day.date()}/*.parquet")
    ]
    assert len(unaffected_files) == 4
    for file in (*unaffected_files, *tmp_path.glob(f"{TRANSACTIONS}.parquet/*")):
        mtime_ns = file.stat().st_mtime_ns
        # Corrupt the file so that any attempt to read it fails the test.
        file.write_bytes(b"x" * file.stat().st_size)
        os.utime(file, ns=(mtime_ns, mtime_ns))
    assert (
        job(spark, write_tables(data_dir, bank_changes=[change]), target=target).count()
        == 1
    )
    assert values(
        warehouse.current().read(ALERTS_TABLE, [str(at(days=41).date())]),
        "rolling_30d_sum",
    ) == [total]


def test_incremental_run_preserves_alerts_between_affected_date_ranges(
    spark, tmp_path, target, warehouse
):
    transactions = [
        make_txn("unread", 9_000, at(days=50)),
        make_txn("between", 1_000, at(days=75)),
    ]
    change_feed = [
        make_txn_change(day, "insert", make_txn(f"new{day}", 1, at(days=day)))
        for day in (0, 100)
    ]
    data_dir = write_tables(
        write_bank_tables(tmp_path, bank_changes=change_feed),
        bank_transactions=transactions,
    )
    incremental.monitor_incremental(spark, data_dir, target=target)
    assert values(warehouse.read(ALERTS_TABLE), "txn_id") == ["between"]


def test_daily_run_between_incremental_runs_does_not_lose_alerts(
    spark, tmp_path, target, warehouse
):
    data_dir = write_bank_tables(
        tmp_path,
        9_000,
        bank_changes=[make_txn_change(1, "insert", make_txn("fed", 2_000, at(days=1)))],
    )
    for job in (
        incremental.monitor_incremental,
        daily.monitor_rolling_volume,
        incremental.monitor_incremental,
    ):
        job(spark, data_dir, target=target)
    assert collect_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "txn_id", "rolling_30d_sum"
    ) == [("fed", 11_000)]

    write_tables(
        data_dir, bank_transactions=[make_txn("landed", 1_000), make_txn("t0", 1)]
    )
    incremental.monitor_incremental(spark, data_dir, target=target)
    assert collect_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "txn_id", "rolling_30d_sum"
    ) == [("fed", 12_000), ("t0", 10_000)]


def test_incremental_run_does_not_restore_deleted_user_data(
    spark, tmp_path, target, warehouse
):
    data_dir = write_bank_tables(
        tmp_path, 10_000, bank_changes=[make_user_change(1, "delete", make_user())]
    )
    cascade_delete_users(spark, data_dir, target=target)
    incremental.monitor_incremental(spark, data_dir, target=target)
    assert (
        warehouse.read(TRANSACTIONS).count()
        == warehouse.read(ALERTS_TABLE).count()
        == 0
    )


def test_stale_corrections_are_ignored(spark, tmp_path, target, warehouse):
    newer_changes = [
        make_txn_change(9, "update", make_txn("t0", 20_000)),
        make_txn_change(10, "delete", make_txn("t1", 0)),
    ]
    stale_changes = [
        make_txn_change(4, "update", make_txn("t0", 5)),
        make_txn_change(5, "insert", make_txn("t1", 5)),
    ]
    incremental.monitor_corrections(
        spark,
        write_bank_tables(tmp_path / "newer", 1, 1, bank_changes=newer_changes),
        target=target,
    )
    alert_changes_df = incremental.monitor_corrections(
        spark,
        write_bank_tables(tmp_path / "older", 1, 1, bank_changes=stale_changes),
        target=target,
    )
    assert alert_changes_df.count() == 0
    assert collect_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "txn_id", "rolling_30d_sum"
    ) == [("t0", 20_000)]


def test_stale_correction_does_not_revert_incremental_insert(
    spark, tmp_path, target, warehouse
):
    runs = [
        (incremental.monitor_incremental, 9, "insert"),
        (incremental.monitor_corrections, 4, "delete"),
    ]
    for job, seq, op in runs:
        job(
            spark,
            write_bank_tables(
                tmp_path / op,
                bank_changes=[make_txn_change(seq, op, make_txn("fed", 20_000))],
            ),
            target=target,
        )
    assert values(warehouse.read(ALERTS_TABLE), "txn_id") == ["fed"]


def test_source_appends_are_processed_and_audited_with_interleaved_daily_run(
    spark, tmp_path, target, warehouse
):
    def run_monitor():
        alerts_df = incremental.monitor_growing_source(spark, data_dir, target=target)
        return collect_sorted_tuples(
            alerts_df, "txn_id", "rolling_30d_sum", "first_run_no", "first_sum"
        )

    data_dir = write_bank_tables(tmp_path / "with space", 9_000, 1_000)
    assert run_monitor() == run_monitor() == [("t1", 10_000, 1, 10_000)]
    write_tables(data_dir, bank_transactions=[make_txn("late", 1_000, at(days=-1))])
    daily.monitor_rolling_volume(spark, data_dir, target=target)
    assert run_monitor() == [("t0", 10_000, 3, 10_000), ("t1", 11_000, 1, 10_000)]
    assert collect_sorted_tuples(
        warehouse.read(incremental.RUN_LOG).drop("run_at")
    ) == [(1, 2, 1, 1), (2, 0, 0, 1), (3, 1, 1, 2)]


@pytest.mark.parametrize(
    "job", [daily.monitor_rolling_volume, incremental.monitor_growing_source]
)
def test_renamed_column_in_one_file_fails_run_and_preserves_alerts(
    spark, tmp_path, target, warehouse, job
):
    job(spark, write_bank_tables(tmp_path, 10_000), target=target)
    table_dir = tmp_path / f"{TRANSACTIONS}.parquet"
    pq.write_table(
        pq.read_table(table_dir).rename_columns({"txn_amount": "amount"}),
        table_dir / "renamed.parquet",
    )
    with pytest.raises(
        MissingColumnError, match="bank_transactions has no column txn_amount"
    ):
        job(spark, str(tmp_path), target=target)
    assert values(warehouse.read(ALERTS_TABLE), "txn_id") == ["t0"]


def test_custom_rule_review_reads_published_table(spark, tmp_path, target):
    (rule,) = parse_rules(
        '[own]\nsum = "txn_amount"\nonly = "txn_amount > 1"\nwindow = { days = 3 }\nat_least = 7'
    )
    data_dir = write_bank_tables(tmp_path, 3, 1, 4, 5)
    daily.monitor_custom_rules(spark, data_dir, rules=[rule], target=target)
    write_tables(data_dir, bank_transactions=[make_txn("since", 99, at(days=9))])
    evidence_cols = ("txn_id", "window_count", "window_first_time")
    review_df = review.review_any_rule(
        spark, data_dir, rules=[rule], top=1, target=target
    )
    assert collect_sorted_tuples(
        review_df, "rank_no", "feature_value", *evidence_cols
    ) == [(1, 9, "t3", 2, at(days=2))]
    sample_df = review.alert_spot_check(spark, data_dir, rule=rule, target=target)
    assert collect_sorted_tuples(sample_df, *evidence_cols) == [
        ("t2", 2, at()),
        ("t3", 2, at(days=2)),
    ]
    assert collect_sorted_tuples(
        review.alert_report(spark, target, rule=rule), "row_no", "own_value"
    ) == [(1, 9), (2, 7)]


def test_top_alerts_resolves_standard_rule_by_name(spark, tmp_path):
    top_alerts_df = review.top_alerts(
        spark, write_bank_tables(tmp_path, 5_000, 1, 6_000), rule="large_single_txn"
    )
    assert collect_sorted_tuples(top_alerts_df, "rank_no", "feature_value") == [
        (1, 6_000),
        (2, 5_000),
    ]


def test_incremental_run_rejects_mismatched_settings(spark, tmp_path, target):
    data_dir = write_bank_tables(tmp_path, 10_000, bank_changes=[])
    daily.monitor_rolling_volume(spark, data_dir, target=target)
    with pytest.raises(ValueError, match="was built with"):
        incremental.monitor_incremental(
            spark, data_dir, threshold=20_000, target=target
        )


def test_rescreened_alerts_match_full_run_on_updated_profiles(
    spark, awkward_dir, target, warehouse
):
    assert (
        incremental.rescreen_changed_users(spark, awkward_dir, target=target).count()
        > 0
    )
    assert (
        incremental.rescreen_changed_users(spark, awkward_dir, target=target).count()
        == 0
    )
    full_run_df = find_combined_alerts(
        read_bank_tables(spark, awkward_dir)[0], warehouse.read(USERS), profile_rules()
    )
    assert_same_rows(
        warehouse.read(incremental.PROFILE_ALERTS).drop(FLAGGED_AT), full_run_df
    )


def test_spot_check_is_deterministic_and_reconciles_with_evidence(
    spark, awkward_dir, tmp_path, target, warehouse
):
    sampled_rows = collect_sorted_tuples(
        review.alert_spot_check(spark, awkward_dir, target=target)
    )
    evidence_rows = collect_sorted_tuples(
        warehouse.read(review.SPOT_CHECK_EVIDENCE),
        "sample_no",
        "txn_timestamp",
        "txn_amount",
    )
    assert [row[0] for row in sampled_rows] == [1, 2, 3, 4, 5]
    for sample_no, *_, total, count, first_timestamp in sampled_rows:
        timestamps, amounts = zip(
            *[row[1:] for row in evidence_rows if row[0] == sample_no]
        )
        assert (total, count, first_timestamp) == (
            sum(amounts),
            len(amounts),
            min(timestamps),
        )
    reordered_dir = write_tables(
        tmp_path,
        **{
            name: generate_edge_case_tables()[name][::-1]
            for name in (TRANSACTIONS, USERS)
        },
    )
    assert (
        collect_sorted_tuples(review.alert_spot_check(spark, reordered_dir))
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(review.alert_spot_check(spark, reordered_dir, seed=1))
        != sampled_rows
    )


def test_recent_transactions_skips_orphans_beyond_top_n_margin(spark, tmp_path):
    orphans = [
        make_txn(f"orphan{n}", 1, at(days=9), "stranger")
        for n in range(2 * review.TOP_N_MARGIN)
    ]
    data_dir = write_tables(
        write_bank_tables(tmp_path, 1, 2, 3), bank_transactions=orphans
    )
    assert collect_sorted_tuples(
        review.recent_transactions(spark, data_dir, k=2), "rank_no", "txn_id"
    ) == [(1, "t2"), (2, "t1")]


def test_sql_extract_runs_custom_query(spark, tmp_path):
    sql = "SELECT last_name, sum(txn_amount) AS moved FROM bank_transactions NATURAL JOIN bank_users GROUP BY 1"
    assert collect_sorted_tuples(
        review.sql_extract(
            spark, write_bank_tables(tmp_path, 1, 2), sql=sql, order_by=()
        )
    ) == [("Quill", 3)]


def test_published_alerts_can_be_reviewed_without_transaction_history(
    spark, tmp_path, target
):
    daily.monitor_rolling_volume(
        spark, write_bank_tables(tmp_path, 9_000, 1_000, 5), target=target
    )
    assert collect_sorted_tuples(
        review.top_alerts(spark, target), "rank_no", "txn_id"
    ) == [(1, "t2"), (2, "t1")]
    assert values(query_tables(spark, target), "table_name") == [ALERTS_TABLE]
    assert collect_sorted_tuples(
        query_tables(spark, target, sql=f"SELECT count(*) FROM {ALERTS_TABLE.upper()}")
    ) == [(2,)]
