-- with: silver_gl
SELECT o.account, a.account_name, o.age_bucket, o.open_lines, o.amount_dr, o.amount_cr, o.oldest_posting_date
FROM (
  SELECT rtrim(account) AS account,
         CASE WHEN DATE '2026-01-15' - posting_date < 0 THEN 'future'
              WHEN DATE '2026-01-15' - posting_date <= 30 THEN '0-30'
              WHEN DATE '2026-01-15' - posting_date <= 60 THEN '31-60'
              WHEN DATE '2026-01-15' - posting_date <= 90 THEN '61-90'
              ELSE 'over 90' END AS age_bucket,
         count(*) AS open_lines,
         CAST(coalesce(sum(amount_dr), 0) AS DECIMAL(28,2)) AS amount_dr,
         CAST(coalesce(sum(amount_cr), 0) AS DECIMAL(28,2)) AS amount_cr,
         min(posting_date) AS oldest_posting_date
  FROM silver_gl WHERE cleared_open_items_symbol = 'Open'
  GROUP BY 1, 2
) o LEFT JOIN gl_accounts a ON o.account = a.account
