-- Each gender's :n customers with the most credit across their earlier applications.
WITH per_customer AS (
    SELECT customer_id, coalesce(sum(credit_amount), 0) AS total_credit
    FROM previous_application
    GROUP BY customer_id
),
ranked AS (
    SELECT
        code_gender,
        row_number() OVER (PARTITION BY code_gender ORDER BY total_credit DESC, customer_id) AS rank_no,
        customer_id,
        total_credit
    FROM application_train
    JOIN per_customer USING (customer_id)
)
SELECT * FROM ranked WHERE rank_no <= :n
