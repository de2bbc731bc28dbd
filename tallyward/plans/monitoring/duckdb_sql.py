"""Independent DuckDB reference queries used to test the monitoring jobs at their default settings.

The queries omit ``flagged_at`` because it is the run timestamp.
"""

from tallyward.plans.loading.duckdb_sql import MERGED_TABLES_CTE
from tallyward.plans.monitoring.screening import SOURCE_COLUMNS

_SOURCE_COLUMNS_SQL = ", ".join(SOURCE_COLUMNS)


def _interval_sql(hours: int) -> str:
    return f"(to_hours({hours}) - to_microseconds(1))"


def _preceding_window_sql(hours: int) -> str:
    frame = f"RANGE BETWEEN {_interval_sql(hours)} PRECEDING AND to_microseconds(1) PRECEDING"
    return f"(PARTITION BY user_id ORDER BY txn_timestamp {frame})"


_SAME_TIMESTAMP_WINDOW = "(PARTITION BY user_id, txn_timestamp ORDER BY txn_id)"


def _window_sum_sql(expr: str, hours: int, result_type: str = "DECIMAL(22, 2)") -> str:
    preceding_sum = f"coalesce(sum({expr}) OVER {_preceding_window_sql(hours)}, 0)"
    return (
        f"({preceding_sum} + sum({expr}) OVER {_SAME_TIMESTAMP_WINDOW})::{result_type}"
    )


def rolling_volume_sql(transactions: str) -> str:
    volume = _window_sum_sql("txn_amount", 720)
    return f"SELECT {_SOURCE_COLUMNS_SQL}, {volume} AS rolling_30d_sum FROM {transactions} JOIN bank_users USING (user_id)"


_WITHDRAWAL_AMOUNT = "if(transaction_type = 'withdrawal', txn_amount, 0)"
_INCOME_RATIO = "txn_amount::DOUBLE / nullif(user_income, 0)::DOUBLE"
_RULE_PREDICATES = {
    "rolling_volume": "rolling_30d_sum >= 10000",
    "large_single_txn": "txn_amount >= 5000",
    "income_ratio": "user_income >= 0 AND 4 * txn_amount > user_income",
    "velocity": "txn_count_24h >= 5",
    "unemployed_spend": "occupation = 'unemployed' AND txn_amount >= 1000",
    "withdrawal_spike": "transaction_type = 'withdrawal' AND withdrawal_sum_7d >= 3000",
    "senior_transfer": "transaction_type = 'transfer' AND txn_amount >= 2000 AND user_age >= 65",
}
_PROFILE_RULES = ("income_ratio", "unemployed_spend", "senior_transfer")


def _rule_alerts_sql(relation: str, rules: tuple[str, ...]) -> str:
    columns = "txn_id, user_id, txn_amount, txn_timestamp"
    return "\nUNION ALL ".join(
        f"SELECT '{rule}' AS rule_name, {columns} FROM {relation} WHERE {_RULE_PREDICATES[rule]}"
        for rule in rules
    )


VOLUMES_CTE = f"""WITH volumes AS ({rolling_volume_sql("bank_transactions")}),
alerts AS (SELECT * FROM volumes WHERE {_RULE_PREDICATES["rolling_volume"]})"""

_FEATURES_CTE = f"""{VOLUMES_CTE}, features AS (
    SELECT *, {_window_sum_sql("1", 24, "BIGINT")} AS txn_count_24h, {_window_sum_sql(_WITHDRAWAL_AMOUNT, 168)} AS withdrawal_sum_7d
    FROM volumes
)"""


def _alert_table_sql(rule: str, *features: str) -> str:
    return f"{_FEATURES_CTE} SELECT {', '.join([_SOURCE_COLUMNS_SQL, *features])} FROM features WHERE {_RULE_PREDICATES[rule]}"


ROLLING_VOLUME_ALERTS = _alert_table_sql("rolling_volume", "rolling_30d_sum")
PUBLISHED_VOLUME_ALERTS = _alert_table_sql(
    "rolling_volume", "rolling_30d_sum::DECIMAL(14, 2) AS rolling_30d_sum"
)
LARGE_SINGLE_ALERTS = _alert_table_sql(
    "large_single_txn", "'large_single_txn' AS rule_name"
)
INCOME_RATIO_ALERTS = _alert_table_sql(
    "income_ratio", f"{_INCOME_RATIO} AS amount_to_income_ratio"
)
VELOCITY_ALERTS = _alert_table_sql("velocity", "txn_count_24h")
UNEMPLOYED_SPEND_ALERTS = _alert_table_sql("unemployed_spend")
WITHDRAWAL_SPIKE_ALERTS = _alert_table_sql("withdrawal_spike", "withdrawal_sum_7d")
SENIOR_TRANSFER_ALERTS = _alert_table_sql("senior_transfer")

ALL_RULE_ALERTS = (
    f"{_FEATURES_CTE} {_rule_alerts_sql('features', tuple(_RULE_PREDICATES))}"
)

STRUCTURING_ALERTS = f"""
SELECT {_SOURCE_COLUMNS_SQL}, {_window_sum_sql("1", 168, "BIGINT")} AS near_limit_count_7d
FROM bank_transactions JOIN bank_users USING (user_id)
WHERE txn_amount BETWEEN 4000 AND 4999.99
QUALIFY near_limit_count_7d >= 3
"""

DRY_RUN_COUNTS = _FEATURES_CTE + "\nUNION ALL".join(
    f" SELECT '{rule}' AS rule_name, count(*) AS processed, count(*) FILTER ({predicate}) AS flagged FROM features"
    for rule, predicate in _RULE_PREDICATES.items()
)

ALERT_CASES = f"""WITH flags AS ({ALL_RULE_ALERTS}), fired AS (
    SELECT user_id, count(DISTINCT rule_name)::INT AS rule_count,
           string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names
    FROM flags GROUP BY user_id
), moved AS (
    SELECT user_id, count(*) AS flagged_transactions, sum(txn_amount)::DECIMAL(22, 2) AS flagged_amount,
           min(txn_timestamp) AS first_alert_time, max(txn_timestamp) AS last_alert_time
    FROM bank_transactions SEMI JOIN flags USING (txn_id) GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY rule_count DESC, flagged_amount DESC, user_id) AS case_no, *
FROM (SELECT user_id, first_name || ' ' || last_name AS customer FROM bank_users)
JOIN fired USING (user_id) JOIN moved USING (user_id)
"""

CUSTOM_RULE_ALERTS = f"""{VOLUMES_CTE}
SELECT 'large_withdrawal' AS rule_name, txn_id, user_id, txn_amount::DOUBLE AS feature_value
FROM volumes WHERE transaction_type = 'withdrawal' AND txn_amount >= 5000
UNION ALL
SELECT 'frequent_7d', txn_id, user_id, {_window_sum_sql("1", 168, "DOUBLE")} AS weekly FROM volumes QUALIFY weekly > 10
UNION ALL
SELECT 'half_income', txn_id, user_id, {_INCOME_RATIO} FROM volumes WHERE user_income >= 0 AND 2 * txn_amount > user_income
"""

DAILY_AUDIT = f"""{VOLUMES_CTE}
SELECT txn_timestamp::DATE AS run_date,
       (sum(count(*)) OVER (ORDER BY run_date))::BIGINT AS processed,
       (sum(count(*) FILTER (rolling_30d_sum >= 10000)) OVER (ORDER BY run_date))::BIGINT AS flagged,
       count(*) FILTER (rolling_30d_sum >= 10000) AS newly_flagged
FROM volumes
GROUP BY run_date
"""

NUMBERED_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY user_id, txn_timestamp, txn_id) AS row_no, {_SOURCE_COLUMNS_SQL}
FROM bank_transactions JOIN bank_users USING (user_id)
"""

RECENT_TRANSACTIONS = """
SELECT (row_number() OVER (ORDER BY txn_timestamp DESC, txn_id))::INT AS rank_no,
       txn_id, first_name, last_name, txn_amount, transaction_type, txn_timestamp
FROM bank_transactions JOIN bank_users USING (user_id)
QUALIFY rank_no <= 20
"""

TOP_ALERTS = f"""{VOLUMES_CTE}
SELECT (row_number() OVER (ORDER BY rolling_30d_sum DESC, txn_id))::INT AS rank_no,
       txn_id, user_id, txn_amount, rolling_30d_sum, txn_timestamp
FROM alerts
QUALIFY rank_no <= 20
"""

ALERT_REPORT = f"""{VOLUMES_CTE}
SELECT row_number() OVER (ORDER BY rolling_30d_sum DESC, txn_timestamp, txn_id) AS row_no, txn_id, user_id,
       first_name || ' ' || last_name AS customer, txn_amount, rolling_30d_sum, txn_timestamp, transaction_type
FROM alerts
"""

ALERT_EPISODES = f"""{VOLUMES_CTE}, marked AS (
    SELECT *, count(*) FILTER (rolling_30d_sum < 10000) OVER history AS gaps
    FROM volumes
    WINDOW history AS (PARTITION BY user_id ORDER BY txn_timestamp, txn_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY gaps) AS episode_no,
       min(txn_timestamp) AS started_at, max(txn_timestamp) AS ended_at, count(*) AS alerts,
       sum(txn_amount)::DECIMAL(22, 2) AS total_amount, max(rolling_30d_sum) AS peak_30d_sum
FROM marked
WHERE rolling_30d_sum >= 10000
GROUP BY user_id, gaps
"""

VELOCITY_USERS = f"""WITH bursts AS (
    SELECT user_id, txn_timestamp,
           count(*) OVER (PARTITION BY user_id ORDER BY txn_timestamp RANGE {_interval_sql(24)} PRECEDING) AS size
    FROM bank_transactions JOIN bank_users USING (user_id)
)
SELECT user_id, min(txn_timestamp) AS first_reached_at, max(size) AS peak_count_24h,
       first(txn_timestamp ORDER BY size DESC, txn_timestamp) AS peak_at
FROM bursts
WHERE size >= 5
GROUP BY user_id
"""

ANY_WINDOW_PEAKS = f"""WITH periods AS (
    SELECT *, sum(txn_amount) OVER (PARTITION BY user_id ORDER BY txn_timestamp RANGE {_interval_sql(720)} PRECEDING) AS volume
    FROM bank_transactions JOIN bank_users USING (user_id)
)
SELECT txn_id, user_id, txn_amount, txn_timestamp, (max(volume) OVER ahead)::DECIMAL(22, 2) AS peak_30d_sum
FROM periods
WINDOW ahead AS (PARTITION BY user_id ORDER BY txn_timestamp RANGE BETWEEN CURRENT ROW AND {_interval_sql(720)} FOLLOWING)
QUALIFY peak_30d_sum >= 10000
"""

_SWEEP_VOLUMES = " UNION ALL ".join(
    f"SELECT {days} AS window_days, user_id, {_window_sum_sql('txn_amount', 24 * days)} AS volume FROM volumes"
    for days in (7, 14, 30, 60)
)
THRESHOLD_SWEEP = f"""{VOLUMES_CTE}, swept AS ({_SWEEP_VOLUMES})
SELECT window_days, threshold, count(user_id) AS processed, count(*) FILTER (volume >= threshold) AS flagged,
       count(DISTINCT user_id) FILTER (volume >= threshold) AS flagged_users
FROM (SELECT *, unnest([5000, 10000, 20000, 50000]) AS threshold FROM (SELECT unnest([7, 14, 30, 60]) AS window_days))
LEFT JOIN swept USING (window_days)
GROUP BY window_days, threshold
"""

CALIBRATED_THRESHOLDS = f"""{VOLUMES_CTE}, peaks AS (
    SELECT max(rolling_30d_sum) AS peak, row_number() OVER (ORDER BY peak DESC) - 1 AS above, count(*) OVER () AS users
    FROM volumes GROUP BY user_id
), limits AS (
    SELECT budget_pct, above AS allowed_users, (peak + 0.01)::DECIMAL(22, 2) AS threshold
    FROM (VALUES (1), (5), (10)) AS budgets(budget_pct) JOIN peaks ON above = users * budget_pct // 100
)
SELECT limits.*, count(DISTINCT user_id) AS flagged_users, count(txn_id) AS flagged_transactions
FROM limits LEFT JOIN volumes ON rolling_30d_sum >= threshold
GROUP BY ALL
"""

_RULE_PAIRS = ", ".join(
    f"('{a}', '{b}')" for a in _RULE_PREDICATES for b in _RULE_PREDICATES if a <= b
)
RULE_OVERLAP = f"""WITH flags AS ({ALL_RULE_ALERTS}), by_transaction AS (
    SELECT list(rule_name) AS rules FROM flags GROUP BY txn_id
), by_user AS (
    SELECT list(DISTINCT rule_name) AS rules FROM flags GROUP BY user_id
)
SELECT rule_a, rule_b,
       (SELECT count(*) FROM by_transaction WHERE list_has_all(rules, [rule_a, rule_b])) AS shared_transactions,
       (SELECT count(*) FROM by_user WHERE list_has_all(rules, [rule_a, rule_b])) AS shared_users
FROM (VALUES {_RULE_PAIRS}) AS pairs(rule_a, rule_b)
"""

SEGMENT_ALERT_RATES = f"""{VOLUMES_CTE}
SELECT occupation, transaction_type, count(*) AS processed, count(*) FILTER (is_alert) AS flagged,
       count(DISTINCT user_id) FILTER (is_alert) AS flagged_users,
       coalesce(sum(txn_amount) FILTER (is_alert), 0)::DECIMAL(22, 2) AS flagged_amount,
       100 * flagged / processed AS alert_rate_pct
FROM (SELECT *, rolling_30d_sum >= 10000 AS is_alert FROM volumes)
GROUP BY occupation, transaction_type
"""

ROLLING_FEATURES = f"""
SELECT txn_id, user_id, txn_timestamp, {_window_sum_sql("txn_amount", 720)} AS rolling_30d_sum,
       {_window_sum_sql("1", 24, "BIGINT")} AS txn_count_24h,
       {_window_sum_sql("if(transaction_type = 'withdrawal', 1, 0)", 168, "BIGINT")} AS withdrawal_count_7d,
       if(withdrawal_count_7d > 0, {_window_sum_sql(_WITHDRAWAL_AMOUNT, 168)}, NULL) AS withdrawal_sum_7d
FROM bank_transactions
"""

GAPS_AND_WEEKLY_PEAKS = f"""
SELECT txn_id, user_id, row_number() OVER history AS txn_no,
       ((epoch_us(txn_timestamp) - lag(epoch_us(txn_timestamp)) OVER history) * 0.000001)::DECIMAL(18, 6)
           AS gap_seconds,
       greatest(max(txn_amount) OVER {_preceding_window_sql(168)}, max(txn_amount) OVER {_SAME_TIMESTAMP_WINDOW}) AS max_amount_7d
FROM bank_transactions
WINDOW history AS (PARTITION BY user_id ORDER BY txn_timestamp, txn_id)
"""

ALERTS_FROM_NEW_TRANSACTIONS = f"""{VOLUMES_CTE}, arrivals AS (
    SELECT row_key AS txn_id, unnest(txn_row) FROM bank_changes
    WHERE entity = 'transaction' AND op = 'insert' AND row_key NOT IN (SELECT txn_id FROM bank_transactions)
      AND txn_row.user_id IS NOT NULL AND txn_row.txn_amount IS NOT NULL AND txn_row.txn_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY change_seq) = 1
), afterwards AS ({rolling_volume_sql("(FROM bank_transactions UNION ALL FROM arrivals)")})
SELECT txn_id, a.user_id, a.txn_timestamp, a.rolling_30d_sum, b.rolling_30d_sum AS previous_sum,
       txn_id IN (SELECT txn_id FROM arrivals) AS is_new_txn
FROM afterwards AS a LEFT JOIN alerts AS b USING (txn_id)
WHERE a.rolling_30d_sum >= 10000 AND a.rolling_30d_sum IS DISTINCT FROM b.rolling_30d_sum
"""

CORRECTED_ALERTS = f"""{VOLUMES_CTE}, {MERGED_TABLES_CTE},
afterwards AS (FROM ({rolling_volume_sql("merged_transactions")}) WHERE rolling_30d_sum >= 10000)
SELECT txn_id, CASE WHEN old_sum IS NULL THEN 'raised' WHEN new_sum IS NULL THEN 'withdrawn' ELSE 'changed' END
       AS alert_change, old_sum, new_sum
FROM (SELECT txn_id, rolling_30d_sum AS old_sum FROM alerts)
FULL JOIN (SELECT txn_id, rolling_30d_sum AS new_sum FROM afterwards) USING (txn_id)
WHERE old_sum IS DISTINCT FROM new_sum
"""

RESCREENED_ALERTS = f"""WITH {MERGED_TABLES_CTE},
earlier AS ({_rule_alerts_sql("bank_transactions JOIN bank_users USING (user_id)", _PROFILE_RULES)}),
later AS ({_rule_alerts_sql("bank_transactions JOIN merged_users USING (user_id)", _PROFILE_RULES)})
SELECT rule_name, txn_id, user_id, 'raised' AS alert_change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT rule_name, txn_id, user_id, 'withdrawn' FROM (FROM earlier EXCEPT FROM later)
"""

LIFETIME_VOLUME_LEVELS = """WITH summed AS (
    SELECT *, row_number() OVER history AS txn_no, (sum(txn_amount) OVER history)::DECIMAL(22, 2) AS lifetime_sum
    FROM bank_transactions WINDOW history AS (PARTITION BY user_id ORDER BY txn_timestamp, txn_id)
), levels AS (SELECT (10000::HUGEINT << doublings)::DECIMAL(22, 2) AS volume_level FROM range(50) AS t(doublings))
SELECT user_id, volume_level, txn_id, txn_no, txn_timestamp, lifetime_sum
FROM summed JOIN levels ON lifetime_sum >= volume_level
QUALIFY txn_no = min(txn_no) OVER (PARTITION BY user_id, volume_level)
"""


def _evidence_sql(rule: str, hours: int, predicate: str = "true") -> str:
    return f"""
    SELECT '{rule}' AS rule_name, *, {_window_sum_sql("1", hours, "BIGINT")} AS window_count,
           {_window_sum_sql("txn_amount", hours)} AS window_amount,
           coalesce(min(txn_timestamp) OVER {_preceding_window_sql(hours)}, txn_timestamp) AS window_first_time
    FROM bank_transactions WHERE {predicate}"""


REVIEWED_ALERTS = f"""WITH flagged AS (
    SELECT *, window_count::DECIMAL(22, 2) AS feature_value FROM ({_evidence_sql("velocity", 24)}) WHERE window_count >= 5
    UNION ALL
    SELECT *, window_amount FROM ({_evidence_sql("withdrawal_spike", 168, "transaction_type = 'withdrawal'")})
    WHERE window_amount >= 3000
    UNION ALL
    SELECT 'large_single_txn', *, 1, txn_amount, txn_timestamp, txn_amount FROM bank_transactions
    WHERE txn_amount >= 5000
)
SELECT rule_name,
       row_number() OVER (PARTITION BY rule_name ORDER BY feature_value DESC, txn_timestamp, txn_id) AS rank_no,
       txn_id, user_id, first_name || ' ' || last_name AS customer, txn_amount, transaction_type, txn_timestamp,
       feature_value, window_count, window_amount, window_first_time
FROM flagged JOIN bank_users USING (user_id)
"""
