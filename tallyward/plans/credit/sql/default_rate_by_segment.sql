-- Segments by gender and income type, riskiest first, with their size and average credit.
WITH segments AS (
    SELECT
        code_gender,
        name_income_type,
        count(*) AS applicants,
        CAST(CAST(100 * count_if(target = 1) AS DECIMAL(20, 0)) / count(*) AS DECIMAL(5, 2)) AS default_rate_pct,
        CAST(try_divide(sum(credit_amount), count(credit_amount)) AS DECIMAL(14, 0)) AS avg_credit
    FROM application_train
    GROUP BY code_gender, name_income_type
)
SELECT
    row_number() OVER (ORDER BY default_rate_pct DESC, code_gender NULLS LAST, name_income_type NULLS LAST) AS rank_no,
    *
FROM segments
