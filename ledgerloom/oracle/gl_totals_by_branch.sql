-- with: silver_gl
SELECT CAST(date_trunc('month', g.posting_date) AS DATE) AS month_start, p.region, p.branch_name, count(*) AS lines,
       CAST(coalesce(sum(g.amount_dr), 0) AS DECIMAL(28,2)) AS amount_dr, CAST(coalesce(sum(g.amount_cr), 0) AS DECIMAL(28,2)) AS amount_cr
FROM silver_gl g LEFT JOIN profit_centres p ON g.profit_center = p.profit_center GROUP BY 1, 2, 3
