-- with: silver_gl
SELECT o.account, a.account_name, o.open_lines, o.amount_dr, o.amount_cr, o.oldest_posting_date
FROM (SELECT rtrim(account) AS account, count(*) AS open_lines,
             CAST(coalesce(sum(amount_dr), 0) AS DECIMAL(28,2)) AS amount_dr, CAST(coalesce(sum(amount_cr), 0) AS DECIMAL(28,2)) AS amount_cr,
             min(posting_date) AS oldest_posting_date
      FROM silver_gl WHERE cleared_open_items_symbol = 'Open' GROUP BY 1) o
LEFT JOIN gl_accounts a ON o.account = a.account
