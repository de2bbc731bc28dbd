-- Per gender, the customers who applied before and the share of those applications that was approved.
WITH per_customer AS (
    SELECT customer_id, count(*) AS applied, count_if(status = 'Approved') AS granted
    FROM previous_application
    GROUP BY customer_id
)
SELECT
    code_gender,
    count(*) AS customers,
    sum(applied) AS applications,
    sum(granted) AS approved,
    100 * sum(granted) / sum(applied) AS approval_rate_pct
FROM application_train
JOIN per_customer USING (customer_id)
GROUP BY code_gender
