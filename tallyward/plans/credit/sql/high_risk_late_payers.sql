-- Per gender, the default rate and mean delay of those over :days late whose credit is above the :percentile.
-- percentile() would gather all amounts in one task, so they are binned and only the deciding bin is sorted.
WITH amounts AS (
    SELECT credit_amount, floor(asinh(credit_amount) * 1000) AS bin, count(*) AS copies
    FROM application_train
    WHERE credit_amount IS NOT NULL
    GROUP BY credit_amount
),
bins AS (
    SELECT bin, sum(copies) AS size FROM amounts GROUP BY bin
),
places AS (
    SELECT
        bin,
        size,
        floor(:percentile * (sum(size) OVER () - 1)) - (sum(size) OVER (ORDER BY bin) - size) AS place_in_bin
    FROM bins
),
candidates AS (
    SELECT credit_amount, place_in_bin, sum(copies) OVER (PARTITION BY bin ORDER BY credit_amount) AS reached
    FROM amounts
    JOIN places USING (bin)
    WHERE place_in_bin BETWEEN 0 AND size - 1
),
payments AS (
    SELECT customer_id, CAST(paid_day AS BIGINT) - due_day AS days_late FROM installments_payments
),
delays AS (
    SELECT customer_id, avg(if(:clip_early AND days_late < 0, 0, days_late)) AS delay
    FROM payments
    GROUP BY customer_id
)
SELECT
    code_gender,
    count(*) AS customers,
    100 * count_if(target = 1) / count(*) AS default_rate_pct,
    avg(delay) AS avg_days_late
FROM application_train
JOIN delays USING (customer_id)
WHERE delay > :days
  AND credit_amount > (SELECT min(credit_amount) FROM candidates WHERE reached > place_in_bin)
GROUP BY code_gender
