-- with: statements
stated AS (
  SELECT a.bank_account, b.statement_date AS d, b.closing_balance - b.opening_balance AS moved,
         b.opening_balance <> lag(b.closing_balance) OVER (PARTITION BY a.bank_account, b.series ORDER BY b.statement_date, b.statement_id) AS breaks
  FROM bank_balances b JOIN bank_accounts a ON a.external_number = b.account_number
),
s AS (SELECT bank_account, d, count(*) AS n, sum(moved) AS moved, count(*) FILTER (breaks) AS breaks FROM stated GROUP BY 1, 2),
l AS (SELECT bank_account, posting_date AS d, count(*) AS n, sum(amount) AS moved FROM statements WHERE bank_account IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT coalesce(s.bank_account, l.bank_account) AS bank_account, coalesce(s.d, l.d) AS statement_date,
         coalesce(s.n, 0) AS statements, coalesce(l.n, 0) AS lines, CAST(coalesce(s.moved, 0) AS DECIMAL(29,2)) AS stated_movement,
         CAST(coalesce(l.moved, 0) AS DECIMAL(28,2)) AS line_movement, coalesce(s.breaks, 0) AS opening_breaks
  FROM s FULL JOIN l ON s.bank_account = l.bank_account AND s.d IS NOT DISTINCT FROM l.d
)
SELECT bank_account, statement_date, statements, lines, stated_movement, line_movement,
       CAST(stated_movement - line_movement AS DECIMAL(30,2)) AS difference, opening_breaks,
       CASE WHEN statements = 0 THEN 'NO STATEMENT' WHEN stated_movement <> line_movement THEN 'INCOMPLETE'
            WHEN opening_breaks > 0 THEN 'OPENING BREAK' ELSE 'PROVEN' END AS status
FROM days
