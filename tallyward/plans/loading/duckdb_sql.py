"""Independent DuckDB reference queries used to test the loading jobs at their default settings."""

from tallyward.schemas import BANK_TABLES, CREDIT_TABLES

_NUMBER = "[+-]?[0-9]+([.][0-9]+)?"


def money(expr: str) -> str:
    """Build SQL to parse a monetary amount. Only the third decimal affects rounding, so later digits are truncated."""
    truncated = rf"regexp_replace({expr}, '(\.[0-9]{{3}})[0-9]+', '\1')"
    rounded = (
        f"TRY_CAST(round(TRY_CAST({truncated} AS DECIMAL(30, 3)), 2) AS DECIMAL(12, 2))"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER}') THEN {rounded} END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL to parse a timestamp, yielding null unless it round-trips to the original string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


_USER_UPLOADS_CTE = f"""user_offers AS (
    SELECT upload_seq, user_id, first_name, last_name, occupation,
           CASE WHEN regexp_full_match(user_age, '[+]?[0-9]+') THEN TRY_CAST(user_age AS INT) END AS age,
           {money("user_income")} AS income,
           coalesce(length(user_id) <= 20 AND length(first_name) <= 50 AND length(last_name) <= 50
                    AND (user_age IS NULL OR age >= 18) AND (user_income IS NULL OR income IS NOT NULL)
                    AND (occupation IS NULL OR occupation IN ('employee', 'unemployed', 'retired')), false) AS valid
    FROM (SELECT DISTINCT * FROM user_uploads)
)"""


def transaction_uploads_cte(
    known_users_sql: str = "SELECT user_id FROM bank_users",
) -> str:
    return f"""txn_offers AS (
    SELECT upload_seq, batch_id, txn_id, user_id, transaction_type,
           {money("txn_amount")} AS amount, {parse_timestamp_sql("txn_timestamp")} AS moment,
           coalesce(length(txn_id) <= 50 AND user_id IN ({known_users_sql}) AND amount >= 0 AND moment IS NOT NULL
                    AND (transaction_type IS NULL OR length(transaction_type) <= 20), false) AS valid
    FROM (SELECT DISTINCT * FROM txn_uploads)
)"""


MERGED_TABLES_CTE = """deciding AS (
    SELECT * FROM bank_changes
    WHERE op = 'delete' OR op IN ('insert', 'update') AND CASE entity
        WHEN 'user' THEN user_row.first_name IS NOT NULL AND user_row.last_name IS NOT NULL
        ELSE txn_row.user_id IS NOT NULL AND txn_row.txn_amount IS NOT NULL AND txn_row.txn_timestamp IS NOT NULL END
    QUALIFY row_number() OVER (PARTITION BY entity, row_key ORDER BY change_seq DESC) = 1
), merged_users AS (
    SELECT *, NULL::BIGINT AS change_seq FROM bank_users
    WHERE user_id NOT IN (SELECT row_key FROM deciding WHERE entity = 'user')
    UNION ALL
    SELECT row_key, unnest(user_row), change_seq FROM deciding WHERE entity = 'user' AND op <> 'delete'
), merged_transactions AS (
    SELECT *, NULL::BIGINT AS change_seq FROM bank_transactions
    WHERE txn_id NOT IN (SELECT row_key FROM deciding WHERE entity = 'transaction')
    UNION ALL
    SELECT row_key, unnest(txn_row), change_seq FROM deciding WHERE entity = 'transaction' AND op <> 'delete'
)"""

MERGED_USERS = f"WITH {MERGED_TABLES_CTE} SELECT * FROM merged_users"

MERGED_TRANSACTIONS = f"WITH {MERGED_TABLES_CTE} SELECT * FROM merged_transactions SEMI JOIN merged_users USING (user_id)"

USER_DELETIONS = """
SELECT user_id, user_id IN (SELECT user_id FROM bank_users) AS was_stored, count(txn_id) AS removed_transactions,
       coalesce(sum(txn_amount), 0)::DECIMAL(22, 2) AS removed_amount
FROM (SELECT DISTINCT row_key AS user_id FROM bank_changes WHERE entity = 'user' AND op = 'delete')
LEFT JOIN bank_transactions USING (user_id)
GROUP BY user_id
"""

USERS_AFTER_INSERT = f"""WITH {_USER_UPLOADS_CTE}
SELECT *, NULL::BIGINT AS upload_seq FROM bank_users
UNION ALL
SELECT user_id, first_name, last_name, age, income, occupation, upload_seq
FROM user_offers ANTI JOIN bank_users USING (user_id)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY upload_seq) = 1
"""


def _upload_outcomes_sql(
    source: str, uploads_cte: str, key: str, target_table: str
) -> str:
    return f"""
SELECT '{source}' AS table_name, upload_seq, {key} AS row_key,
       CASE WHEN NOT valid THEN 'rejected'
            WHEN {key} IN (SELECT {key} FROM {target_table}) THEN 'already_stored'
            WHEN upload_seq = min(upload_seq) OVER (PARTITION BY {key}, valid) THEN 'inserted'
            ELSE 'repeated' END AS outcome
FROM {uploads_cte}"""


UPLOAD_OUTCOMES = f"""WITH {_USER_UPLOADS_CTE},
{transaction_uploads_cte("SELECT user_id FROM bank_users UNION SELECT user_id FROM user_offers WHERE valid")}
{_upload_outcomes_sql("user_uploads", "user_offers", "user_id", "bank_users")}
UNION ALL
{_upload_outcomes_sql("txn_uploads", "txn_offers", "txn_id", "bank_transactions")}
"""

BATCH_OUTCOMES = f"""WITH {transaction_uploads_cte()}, winners AS (
    SELECT min(upload_seq) AS upload_seq, true AS wins
    FROM txn_offers ANTI JOIN bank_transactions USING (txn_id)
    WHERE batch_id NOT IN (SELECT batch_id FROM txn_offers WHERE NOT valid)
    GROUP BY txn_id
)
SELECT batch_id, count(*) AS offered, count(*) FILTER (NOT valid) AS invalid, bool_and(valid) AS committed,
       count(wins) AS inserted, coalesce(sum(amount) FILTER (wins), 0)::DECIMAL(22, 2) AS inserted_amount
FROM txn_offers LEFT JOIN winners USING (upload_seq)
GROUP BY batch_id
"""

REBUILD_SUMMARY = """WITH offered AS (
    SELECT 'bank_users' AS table_name, user_income AS amount,
           length(user_id) > 20 OR length(first_name) > 50 OR length(last_name) > 50 OR user_age < 18
           OR occupation NOT IN ('employee', 'unemployed', 'retired') AS violates
    FROM bank_users
    UNION ALL
    SELECT 'bank_transactions', txn_amount,
           length(txn_id) > 50 OR length(user_id) > 20 OR length(transaction_type) > 20 OR txn_amount < 0
           OR user_id NOT IN (SELECT user_id FROM bank_users)
    FROM bank_transactions
), judged AS (SELECT *, NOT EXISTS (SELECT 1 FROM offered WHERE violates) AS loads FROM offered)
SELECT table_name, count(loads) AS offered, count(*) FILTER (violates) AS violating, count(*) FILTER (loads) AS stored,
       coalesce(sum(amount) FILTER (loads), 0)::DECIMAL(22, 2) AS stored_total
FROM (VALUES ('bank_users'), ('bank_transactions')) AS names(table_name) LEFT JOIN judged USING (table_name)
GROUP BY table_name
"""

TRANSACTIONS_PER_DAY = """
SELECT txn_timestamp::DATE AS txn_date, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       sum(txn_amount)::DECIMAL(22, 2) AS total_amount,
       min(txn_timestamp) AS first_time, max(txn_timestamp) AS last_time
FROM bank_transactions
GROUP BY txn_date
"""

ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, min({time_expr}) AS first_time, max({time_expr}) AS last_time"
    f" FROM {table}"
    for table in (*BANK_TABLES, *CREDIT_TABLES)
    for time_expr in [
        "txn_timestamp" if table == "bank_transactions" else "NULL::TIMESTAMP"
    ]
)

KEY_VIOLATIONS = """
SELECT table_name, key_value, if(key_value IS NULL, 'missing', 'duplicate') AS problem, count(*) AS occurrences,
       min(upload_seq) AS first_seq, max(upload_seq) AS last_seq
FROM (SELECT 'user_uploads' AS table_name, user_id AS key_value, upload_seq FROM user_uploads
      UNION SELECT 'txn_uploads', txn_id, upload_seq FROM txn_uploads)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
"""

_UNPIVOTED_UPLOADS_CTE = """cells AS (
    SELECT 'user_uploads' AS table_name, upload_seq, column_name, offered_value
    FROM user_uploads UNPIVOT INCLUDE NULLS
        (offered_value FOR column_name IN (user_id, first_name, last_name, user_age, user_income, occupation))
    UNION
    SELECT 'txn_uploads', upload_seq, column_name, offered_value
    FROM txn_uploads UNPIVOT INCLUDE NULLS
        (offered_value FOR column_name IN (txn_id, user_id, txn_amount, transaction_type, txn_timestamp))
)"""

RULE_VIOLATIONS = rf"""WITH {_UNPIVOTED_UPLOADS_CTE}
SELECT table_name, upload_seq, column_name,
       CASE WHEN offered_value IS NULL
                THEN if(column_name IN ('user_age', 'user_income', 'occupation', 'transaction_type'), NULL, 'missing')
            WHEN column_name = 'occupation' AND offered_value NOT IN ('employee', 'unemployed', 'retired')
                THEN 'not_allowed'
            WHEN NOT regexp_full_match(offered_value, '{_NUMBER}') THEN NULL
            WHEN column_name = 'user_age' AND regexp_full_match(offered_value, '-.*|\+?0*([0-9]|1[0-7])(\..*)?')
                THEN 'under_age'
            WHEN column_name = 'txn_amount' AND offered_value LIKE '-%'
                 AND NOT regexp_full_match(offered_value, '-0+(\.(0|00|00[0-4].*))?') THEN 'negative'
       END AS problem,
       offered_value
FROM cells
WHERE problem IS NOT NULL
"""

TYPE_VIOLATIONS = f"""WITH {_UNPIVOTED_UPLOADS_CTE}
SELECT table_name, upload_seq, column_name,
       CASE WHEN column_name IN ('user_id', 'occupation', 'transaction_type')
                THEN if(length(offered_value) > 20, 'too_long', NULL)
            WHEN column_name IN ('txn_id', 'first_name', 'last_name')
                THEN if(length(offered_value) > 50, 'too_long', NULL)
            WHEN column_name = 'txn_timestamp' THEN if({parse_timestamp_sql("offered_value")} IS NULL, 'malformed', NULL)
            WHEN NOT regexp_full_match(offered_value, if(column_name = 'user_age', '[+-]?[0-9]+', '{_NUMBER}'))
                THEN 'malformed'
            WHEN column_name = 'user_age' THEN if(TRY_CAST(offered_value AS INT) IS NULL, 'overflow', NULL)
            WHEN {money("offered_value")} IS NULL THEN 'overflow'
       END AS problem,
       offered_value
FROM cells
WHERE offered_value IS NOT NULL AND problem IS NOT NULL
"""

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_key,"
    f" count(*) AS orphan_rows FROM {child} ANTI JOIN {parent} USING ({column})"
    f" WHERE {column} IS NOT NULL GROUP BY {column}"
    for column, parent, children in [
        ("user_id", "bank_users", ["txn_uploads", "bank_transactions"]),
        (
            "customer_id",
            "application_train",
            ["previous_application", "bureau", "installments_payments"],
        ),
        ("prev_id", "previous_application", ["installments_payments"]),
    ]
    for child in children
)

PROFILE_VERSIONS = """WITH states AS (
    SELECT DISTINCT row_key AS user_id, if(op = 'delete', NULL, user_row) AS profile, change_seq, changed_at
    FROM bank_changes WHERE entity = 'user' AND (op = 'delete'
        OR op IN ('insert', 'update') AND user_row.first_name IS NOT NULL AND user_row.last_name IS NOT NULL)
    UNION ALL
    SELECT user_id, struct_pack(first_name, last_name, user_age, user_income, occupation), NULL, NULL FROM bank_users
), altering AS (
    FROM states
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY change_seq NULLS FIRST)
)
SELECT user_id, count(profile) OVER versions AS version_no, profile.*, change_seq, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to,
       lead(if(profile IS NULL, 'delete', 'update')) OVER versions AS ended_by
FROM altering WINDOW versions AS (PARTITION BY user_id ORDER BY change_seq NULLS FIRST) QUALIFY profile IS NOT NULL
"""
