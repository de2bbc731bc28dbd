"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tallyward.catalog import JOBS
from tallyward.plans.credit import duckdb_sql as credit
from tallyward.plans.loading import duckdb_sql as loading
from tallyward.plans.monitoring import duckdb_sql as monitoring
from tallyward.plans.monitoring.screening import FLAGGED_AT
from tallyward.plans.wrangling import duckdb_sql as wrangling
from tallyward.session import settings
from tallyward.streaming import duckdb_sql as streaming
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_duckdb

SQL_BY_JOB = {
    "monitor_rolling_volume": monitoring.PUBLISHED_VOLUME_ALERTS,
    "monitor_large_single": monitoring.LARGE_SINGLE_ALERTS,
    "monitor_income_ratio": monitoring.INCOME_RATIO_ALERTS,
    "monitor_velocity": monitoring.VELOCITY_ALERTS,
    "monitor_unemployed_spend": monitoring.UNEMPLOYED_SPEND_ALERTS,
    "monitor_withdrawal_spike": monitoring.WITHDRAWAL_SPIKE_ALERTS,
    "monitor_senior_transfer": monitoring.SENIOR_TRANSFER_ALERTS,
    "monitor_structuring": monitoring.STRUCTURING_ALERTS,
    "monitor_custom_rules": monitoring.CUSTOM_RULE_ALERTS,
    "all_rules_alerts": monitoring.ALL_RULE_ALERTS,
    "monitor_daily_audit": monitoring.DAILY_AUDIT,
    "monitor_incremental": monitoring.ALERTS_FROM_NEW_TRANSACTIONS,
    "monitor_corrections": monitoring.CORRECTED_ALERTS,
    "rescreen_changed_users": monitoring.RESCREENED_ALERTS,
    "sql_extract": monitoring.NUMBERED_EXTRACT,
    "recent_transactions": monitoring.RECENT_TRANSACTIONS,
    "top_alerts": monitoring.TOP_ALERTS,
    "alert_report": monitoring.ALERT_REPORT,
    "review_any_rule": monitoring.REVIEWED_ALERTS,
    "alert_episodes": monitoring.ALERT_EPISODES,
    "alert_cases": monitoring.ALERT_CASES,
    "velocity_users": monitoring.VELOCITY_USERS,
    "any_window_volume": monitoring.ANY_WINDOW_PEAKS,
    "rule_dry_run": monitoring.DRY_RUN_COUNTS,
    "threshold_window_sweep": monitoring.THRESHOLD_SWEEP,
    "calibrate_threshold": monitoring.CALIBRATED_THRESHOLDS,
    "rule_overlap": monitoring.RULE_OVERLAP,
    "alert_rate_by_segment": monitoring.SEGMENT_ALERT_RATES,
    "rolling_features": monitoring.ROLLING_FEATURES,
    "user_history_function": monitoring.GAPS_AND_WEEKLY_PEAKS,
    "whole_history_function": monitoring.LIFETIME_VOLUME_LEVELS,
    "rebuild_bank_tables": loading.REBUILD_SUMMARY,
    "transaction_store_by_day": loading.TRANSACTIONS_PER_DAY,
    "insert_new_users": loading.USERS_AFTER_INSERT,
    "load_bank_uploads": loading.UPLOAD_OUTCOMES,
    "load_transaction_batches": loading.BATCH_OUTCOMES,
    "merge_user_changes": loading.MERGED_USERS,
    "merge_transaction_changes": loading.MERGED_TRANSACTIONS,
    "cascade_delete_users": loading.USER_DELETIONS,
    "user_profile_history": loading.PROFILE_VERSIONS,
    "check_primary_keys": loading.KEY_VIOLATIONS,
    "check_column_constraints": loading.RULE_VIOLATIONS,
    "check_declared_types": loading.TYPE_VIOLATIONS,
    "check_foreign_keys": loading.FOREIGN_KEY_VIOLATIONS,
    "verify_load": loading.ROW_COUNTS,
    "default_rate_by_segment": credit.SEGMENT_DEFAULT_RATES,
    "approval_rate_by_gender": credit.APPROVAL_RATES,
    "top_previous_credit": credit.TOP_PREVIOUS_CREDIT,
    "high_risk_late_payers": credit.HIGH_RISK_LATE_PAYERS,
    "most_unstable_defaulters": credit.MOST_UNSTABLE_DEFAULTERS,
    "credit_sql_agreement": credit.EXPECTED_RECONCILIATION,
    "default_rate_by_score_band": credit.SCORE_BAND_DEFAULT_RATES,
    "credit_customer_features": credit.CUSTOMER_FEATURES,
    "delay_number_stats": credit.DELAY_STATS,
    "compare_customer_sets": credit.CUSTOMER_SETS,
    "customer_set_sizes": credit.CUSTOMER_SET_SIZES,
    "parse_logs": wrangling.PARSED_LOGS,
    "log_summary": wrangling.LOG_SUMMARY,
    "linked_log_users": wrangling.LINKED_USERS,
    "reversed_words": wrangling.REVERSED_WORDS,
    "clean_people": wrangling.CLEAN_PEOPLE,
    "tally_pairs": wrangling.ITEM_TOTALS,
    "sales_summary": wrangling.SALES_SUMMARY,
    "customer_order_merge": wrangling.CUSTOMERS_WITH_ORDERS,
    "city_order_summary": wrangling.CITY_ORDER_SUMMARY,
    "average_scores": wrangling.CLERK_AVERAGES,
    "clerks_by_average": wrangling.CLERKS_BY_AVERAGE,
    "inventory_value": wrangling.INVENTORY_VALUE,
    "inventory_statistics": wrangling.INVENTORY_STATISTICS,
    "profile_columns": wrangling.COLUMN_PROFILES,
    "describe_numeric": wrangling.NUMERIC_SUMMARIES,
    "stream_rolling_volume": monitoring.ROLLING_VOLUME_ALERTS,
    "stream_velocity": streaming.RAPID_TRANSACTIONS,
    "stream_row_rules": streaming.ROW_RULE_ALERTS,
    "stream_load_transactions": streaming.LOADED_TRANSACTIONS,
    "stream_apply_changes": streaming.USER_TOTALS_AFTER_CHANGES,
    "stream_log_metrics": streaming.DAILY_LOG_METRICS,
}

CONF_BY_DATASET = {
    "sample_dir": {"spark.sql.ansi.enabled": "false"},
    "awkward_dir": LARGE_SCALE_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Query planning dominates small jobs, so they run concurrently."""

    def run_job(job, data_dir, conf):
        session = spark.newSession()
        with settings(session, conf):
            return JOBS[job](session, data_dir).drop(FLAGGED_AT).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (job, tables): pool.submit(
                run_job, job, request.getfixturevalue(tables), CONF_BY_DATASET[tables]
            )
            for job, tables in map(itemgetter("job", "tables"), selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_query(request, results, job, tables):
    expected = run_duckdb(request.getfixturevalue(tables), SQL_BY_JOB[job])
    assert expected.num_rows or tables != "awkward_dir"
    assert_same_rows(results[job, tables].result(), expected)
