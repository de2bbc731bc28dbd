"""Independent DuckDB reference queries for testing the credit jobs at their default settings."""

_HISTORIES_CTE = """WITH histories AS (
    SELECT *,
        (SELECT count(*) FROM previous_application AS h WHERE h.customer_id = a.customer_id) AS previous_count,
        (SELECT count(*) FROM previous_application AS h WHERE h.customer_id = a.customer_id AND status = 'Approved')
            AS approved_count,
        (SELECT coalesce(sum(h.credit_amount), 0)::DECIMAL(24, 2) FROM previous_application AS h
         WHERE h.customer_id = a.customer_id) AS previous_credit,
        (SELECT count(*) FROM bureau AS h WHERE h.customer_id = a.customer_id AND is_active AND opened_day >= -730)
            AS active_last_2y,
        (SELECT coalesce(sum(prolongations), 0)::BIGINT FROM bureau AS h WHERE h.customer_id = a.customer_id)
            AS total_prolongations,
        (SELECT sum(paid_day::BIGINT - due_day) FROM installments_payments AS h WHERE h.customer_id = a.customer_id)
            AS delay,
        (SELECT greatest(count(paid_day::BIGINT - due_day), 1) FROM installments_payments AS h
         WHERE h.customer_id = a.customer_id) AS paid
    FROM application_train AS a
), scores AS (
    SELECT *, delay / paid AS avg_payment_delay,
           ((2 * active_last_2y + 5 * total_prolongations) * paid + 3 * coalesce(delay, 0)) / paid AS instability_score
    FROM histories
)"""

CUSTOMER_FEATURES = f"""{_HISTORIES_CTE}
SELECT customer_id, target, credit_amount, previous_count, approved_count, previous_credit, active_last_2y,
       total_prolongations, avg_payment_delay
FROM scores
"""

SEGMENT_DEFAULT_RATES = """WITH sums AS (
    SELECT code_gender, name_income_type, count(*) AS applicants, count(*) FILTER (target = 1) AS defaulters,
           (100 * sum(credit_amount))::HUGEINT AS cents, nullif(count(credit_amount), 0) AS amounts
    FROM application_train GROUP BY ALL
), segments AS (
    SELECT code_gender, name_income_type, applicants,
           (((20000 * defaulters + applicants) // (2 * applicants)) * 0.01)::DECIMAL(5, 2) AS default_rate_pct,
           (sign(cents) * ((abs(cents) + 50 * amounts) // (100 * amounts)))::DECIMAL(14, 0) AS avg_credit
    FROM sums
)
SELECT (row_number() OVER (ORDER BY default_rate_pct DESC, code_gender, name_income_type))::INT AS rank_no, *
FROM segments
"""

APPROVAL_RATES = """
SELECT code_gender, count(DISTINCT customer_id) AS customers, count(*) AS applications,
       count(*) FILTER (status = 'Approved') AS approved, 100 * approved / applications AS approval_rate_pct
FROM previous_application JOIN application_train USING (customer_id)
GROUP BY code_gender
"""

TOP_PREVIOUS_CREDIT = f"""{_HISTORIES_CTE}
SELECT code_gender,
       (row_number() OVER (PARTITION BY code_gender ORDER BY previous_credit DESC, customer_id))::INT AS rank_no,
       customer_id, previous_credit AS total_credit
FROM scores
WHERE previous_count > 0
QUALIFY rank_no <= 5
"""

HIGH_RISK_LATE_PAYERS = f"""{_HISTORIES_CTE}
SELECT code_gender, count(*) AS customers, 100 * count(*) FILTER (target = 1) / count(*) AS default_rate_pct,
       avg(avg_payment_delay) AS avg_days_late
FROM scores
WHERE avg_payment_delay > 30
  AND credit_amount > (SELECT quantile_cont(credit_amount::DECIMAL(18, 4), 0.75) FROM application_train)
GROUP BY code_gender
"""

MOST_UNSTABLE_DEFAULTERS = f"""{_HISTORIES_CTE}
SELECT (row_number() OVER (ORDER BY instability_score DESC, customer_id))::INT AS rank_no, customer_id, active_last_2y,
       total_prolongations, coalesce(avg_payment_delay, 0) AS avg_payment_delay, instability_score
FROM scores
WHERE target = 1
QUALIFY rank_no <= 10
"""

EXPECTED_RECONCILIATION = "\nUNION ALL\n".join(
    f"SELECT '{query_name}' AS question, count(*) AS shared_rows, 0::BIGINT AS dataframe_only_rows,"
    f" 0::BIGINT AS sql_only_rows FROM ({query})"
    for query_name, query in {
        "default_rate_by_segment": SEGMENT_DEFAULT_RATES,
        "approval_rate_by_gender": APPROVAL_RATES,
        "top_previous_credit": TOP_PREVIOUS_CREDIT,
        "high_risk_late_payers": HIGH_RISK_LATE_PAYERS,
        "most_unstable_defaulters": MOST_UNSTABLE_DEFAULTERS,
    }.items()
)

SCORE_BAND_DEFAULT_RATES = f"""{_HISTORIES_CTE}
SELECT (10 * floor(instability_score / 10))::BIGINT AS band_start, count(*) AS applicants,
       count(*) FILTER (target = 1) AS defaulters, 100 * defaulters / applicants AS default_rate_pct,
       100 * sum(defaulters) OVER (ORDER BY band_start DESC) / nullif(sum(defaulters) OVER (), 0) AS captured_pct
FROM scores
GROUP BY band_start
"""

DELAY_STATS = """
SELECT count(*) FILTER (n > 0) AS positive_count, count(*) FILTER (n < 0) AS negative_count,
       count(*) FILTER (n = 0) AS zero_count, coalesce(sum(n) FILTER (n & 1 = 0), 0)::BIGINT AS even_sum,
       coalesce(sum(n) FILTER (n & 1 = 1), 0)::BIGINT AS odd_sum, max(n) AS max_value, min(n) AS min_value
FROM (SELECT paid_day::BIGINT - due_day AS n FROM installments_payments)
"""

_SETS_CTE = """WITH a AS (SELECT DISTINCT customer_id FROM previous_application WHERE customer_id IS NOT NULL),
b AS (SELECT DISTINCT customer_id FROM bureau WHERE customer_id IS NOT NULL)
"""
_SET_QUERIES = {
    "intersection": "FROM a INTERSECT FROM b",
    "union": "FROM a UNION FROM b",
    "difference": "FROM a EXCEPT FROM b",
    "symmetric_difference": "(FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a)",
}

CUSTOMER_SETS = _SETS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS set_name, customer_id FROM ({query})"
    for name, query in _SET_QUERIES.items()
)

CUSTOMER_SET_SIZES = f"{_SETS_CTE} SELECT " + ", ".join(
    f"(SELECT count(*) FROM ({query})) AS {name}_size"
    for name, query in {"a": "FROM a", "b": "FROM b", **_SET_QUERIES}.items()
)
