-- with: silver_gl
lines AS (
  SELECT upper(trim(company_code)) AS company_code, rtrim(account) AS account,
         CAST(date_trunc('month', posting_date) AS DATE) AS m, coalesce(amount_dr, 0) AS dr, coalesce(amount_cr, 0) AS cr
  FROM silver_gl
),
months AS (
  SELECT f.company_code, f.account, CAST(unnest(generate_series(f.first, t.last, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT company_code, account, min(m) AS first FROM lines GROUP BY ALL) f, (SELECT max(m) AS last FROM lines) t
),
totals AS (
  SELECT s.company_code, s.account, s.m, coalesce(sum(l.dr) FILTER (l.m = s.m), 0) AS dr,
         coalesce(sum(l.cr) FILTER (l.m = s.m), 0) AS cr, coalesce(sum(l.dr - l.cr), 0) AS closing
  FROM months s LEFT JOIN lines l ON l.company_code = s.company_code AND l.account = s.account AND l.m <= s.m
  GROUP BY ALL
)
SELECT t.company_code, t.account, t.m AS month_start, a.account_name, a.account_group,
       CAST(closing - dr + cr AS DECIMAL(38,2)) AS opening_balance, CAST(dr AS DECIMAL(28,2)) AS amount_dr,
       CAST(cr AS DECIMAL(28,2)) AS amount_cr, CAST(closing AS DECIMAL(38,2)) AS closing_balance,
       CASE a.normal_balance WHEN 'D' THEN closing < 0 WHEN 'C' THEN closing > 0 END AS against_normal
FROM totals t LEFT JOIN gl_accounts a ON a.account = t.account
