"""Independent DuckDB reference queries for testing each stream's final output after all rows are delivered."""

from tallyward.plans.loading.duckdb_sql import (
    MERGED_TABLES_CTE,
    transaction_uploads_cte,
)
from tallyward.plans.monitoring.duckdb_sql import ALL_RULE_ALERTS, VELOCITY_ALERTS
from tallyward.plans.wrangling.duckdb_sql import PARSED_LOGS

RAPID_TRANSACTIONS = f"SELECT txn_id, user_id, txn_amount, txn_timestamp, txn_count_24h FROM ({VELOCITY_ALERTS})"

ROW_RULE_ALERTS = f"""
SELECT * FROM ({ALL_RULE_ALERTS})
WHERE rule_name IN ('large_single_txn', 'income_ratio', 'unemployed_spend', 'senior_transfer')
"""

LOADED_TRANSACTIONS = f"""WITH {transaction_uploads_cte()}
SELECT txn_id, user_id, amount AS txn_amount, transaction_type, moment AS txn_timestamp, upload_seq
FROM txn_offers ANTI JOIN bank_transactions USING (txn_id)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY upload_seq) = 1
"""

USER_TOTALS_AFTER_CHANGES = f"""WITH {MERGED_TABLES_CTE}
SELECT user_id, user_income, occupation, count(txn_id) AS txn_count,
       coalesce(sum(txn_amount), 0)::DECIMAL(22, 2) AS total_amount
FROM merged_users LEFT JOIN merged_transactions USING (user_id)
GROUP BY ALL
"""

DAILY_LOG_METRICS = f"""
SELECT event_time::DATE AS event_date, action, count(*) AS line_count,
       coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(22, 2) AS revenue,
       count(*) FILTER (has_error) AS error_count
FROM ({PARSED_LOGS})
GROUP BY ALL
"""
