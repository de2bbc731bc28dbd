-- The :k defaulters with the highest instability scores.
WITH credits AS (
    SELECT customer_id, count_if(is_active AND opened_day >= -730) AS active, sum(prolongations) AS prolonged
    FROM bureau
    GROUP BY customer_id
),
payments AS (
    SELECT customer_id, CAST(paid_day AS BIGINT) - due_day AS days_late FROM installments_payments
),
delays AS (
    SELECT customer_id, sum(if(:clip_early AND days_late < 0, 0, days_late)) AS delay, count(days_late) AS paid
    FROM payments
    GROUP BY customer_id
),
features AS (
    SELECT
        customer_id,
        coalesce(active, 0) AS active_last_2y,
        coalesce(prolonged, 0) AS total_prolongations,
        coalesce(delay, 0) AS delay,
        CAST(greatest(paid, 1) AS DOUBLE) AS paid
    FROM application_train
    LEFT JOIN credits USING (customer_id)
    LEFT JOIN delays USING (customer_id)
    WHERE target = 1
),
best AS (
    SELECT
        customer_id,
        active_last_2y,
        total_prolongations,
        delay / paid AS avg_payment_delay,
        -- Dividing once, at the end, makes equal scores come out equal.
        ((2 * active_last_2y + 5 * total_prolongations) * paid + 3 * delay) / paid AS instability_score
    FROM features
    ORDER BY instability_score DESC, customer_id
    LIMIT :k
)
SELECT row_number() OVER (ORDER BY instability_score DESC, customer_id) AS rank_no, * FROM best
