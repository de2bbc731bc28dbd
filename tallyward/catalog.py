"""Registry of the jobs available from the command line, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyward.plans.credit import estimates, exploration, models, portfolio
from tallyward.plans.credit.features import credit_customer_features
from tallyward.plans.loading import (
    changes,
    databases,
    full_loads,
    quality,
    uploads,
    versions,
)
from tallyward.plans.monitoring import (
    activity,
    anomalies,
    daily,
    database,
    features,
    incremental,
    peer_groups,
    review,
    tuning,
)
from tallyward.plans.synthetic import generators, planting, trials
from tallyward.plans.wrangling import logs, profiling, sales, texts
from tallyward.streaming import alerts, loads, metrics

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "Monitoring runs": [
        daily.monitor_rolling_volume,
        daily.monitor_large_single,
        daily.monitor_income_ratio,
        daily.monitor_velocity,
        daily.monitor_unemployed_spend,
        daily.monitor_withdrawal_spike,
        daily.monitor_senior_transfer,
        daily.monitor_structuring,
        daily.monitor_custom_rules,
        daily.all_rules_alerts,
        daily.monitor_daily_audit,
        database.monitor_database,
        incremental.monitor_incremental,
        incremental.monitor_corrections,
        incremental.monitor_growing_source,
        incremental.rescreen_changed_users,
    ],
    "Alert review": [
        review.sql_extract,
        review.recent_transactions,
        review.top_alerts,
        review.alert_report,
        review.review_any_rule,
        review.alert_spot_check,
        review.alert_episodes,
        review.alert_cases,
        review.velocity_users,
        review.any_window_volume,
    ],
    "Rule tuning": [
        tuning.rule_dry_run,
        tuning.threshold_window_sweep,
        tuning.calibrate_threshold,
        tuning.rule_overlap,
        tuning.alert_rate_by_segment,
    ],
    "User behaviour": [
        features.rolling_features,
        features.user_history_function,
        features.whole_history_function,
        activity.approx_active_users,
        activity.approx_busiest_users,
        peer_groups.user_peer_groups,
        anomalies.transaction_anomaly_model,
    ],
    "Loading": [
        full_loads.rebuild_bank_tables,
        full_loads.transaction_store_by_day,
        full_loads.load_credit_files,
        full_loads.compact_tables,
        databases.import_database_tables,
        databases.export_bank_tables,
        uploads.insert_new_users,
        uploads.load_bank_uploads,
        uploads.load_transaction_batches,
        changes.merge_user_changes,
        changes.merge_transaction_changes,
        changes.cascade_delete_users,
        versions.user_profile_history,
    ],
    "Data quality": [
        quality.check_primary_keys,
        quality.check_column_constraints,
        quality.check_declared_types,
        quality.check_foreign_keys,
        quality.verify_load,
        profiling.query_tables,
        profiling.profile_columns,
        profiling.describe_numeric,
    ],
    "Credit risk": [
        portfolio.default_rate_by_segment,
        portfolio.approval_rate_by_gender,
        portfolio.top_previous_credit,
        portfolio.high_risk_late_payers,
        portfolio.most_unstable_defaulters,
        portfolio.credit_sql_agreement,
        portfolio.default_rate_by_score_band,
        credit_customer_features,
        estimates.approx_credit_percentiles,
        estimates.approx_late_payers,
        exploration.installments_preview,
        exploration.delay_number_stats,
        exploration.compare_customer_sets,
        exploration.customer_set_sizes,
        models.fit_instability_weights,
        models.default_risk_model,
    ],
    "Wrangling": [
        logs.parse_logs,
        logs.log_summary,
        logs.linked_log_users,
        texts.reversed_words,
        texts.clean_people,
        texts.tally_pairs,
        sales.sales_summary,
        sales.customer_order_merge,
        sales.city_order_summary,
        sales.average_scores,
        sales.clerks_by_average,
        sales.inventory_value,
        sales.inventory_statistics,
    ],
    "Synthetic data": [
        planting.synth_bank,
        generators.synth_users,
        generators.synth_transactions,
        generators.shuffle_transactions,
        planting.plant_test_records,
        trials.rule_trial_run,
    ],
    "Streams": [
        alerts.stream_rolling_volume,
        alerts.stream_velocity,
        alerts.stream_row_rules,
        loads.stream_load_transactions,
        loads.stream_apply_changes,
        metrics.stream_log_metrics,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
