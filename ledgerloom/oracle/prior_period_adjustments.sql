-- with: silver_gl
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month_start, upper(document_type) AS document_type,
       count(*) AS lines, CAST(coalesce(sum(amount_dr), 0) AS DECIMAL(28,2)) AS amount_dr,
       CAST(coalesce(sum(amount_cr), 0) AS DECIMAL(28,2)) AS amount_cr
FROM silver_gl WHERE is_prior_period_adjustment = 'Yes' GROUP BY 1, 2
