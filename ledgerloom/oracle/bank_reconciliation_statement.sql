-- with: silver_gl bank_ledger statements
stated AS (SELECT a.bank_account, b.* FROM bank_balances b JOIN bank_accounts a ON a.external_number = b.account_number),
days AS (SELECT DISTINCT bank_account, statement_date AS d, min(statement_date) OVER (PARTITION BY bank_account) AS first_day FROM stated),
series AS (SELECT bank_account, series, arg_min(opening_balance, (statement_date, statement_id)) AS opening FROM stated GROUP BY ALL),
latest AS (
  SELECT y.bank_account, y.d, s.series, any_value(s.opening) AS opening, arg_max(b.closing_balance, (b.statement_date, b.statement_id)) AS closing
  FROM days y JOIN series s USING (bank_account)
  LEFT JOIN stated b ON b.bank_account = s.bank_account AND b.series = s.series AND b.statement_date <= y.d
  GROUP BY ALL
),
balances AS (SELECT bank_account, d, sum(coalesce(closing, opening)) AS bank_balance, sum(opening) AS opening FROM latest GROUP BY ALL),
lines AS (
  SELECT bank_account, posting_date, reference, amount, 1 AS n FROM bank_ledger WHERE amount <> 0
  UNION ALL
  SELECT bank_account, posting_date, reference, amount, -1 FROM statements WHERE amount <> 0
),
items AS (
  SELECT y.bank_account, y.d, l.reference, l.amount, sum(l.n) AS excess, count(*) FILTER (l.n = 1) AS booked
  FROM days y JOIN lines l ON l.bank_account = y.bank_account AND l.posting_date BETWEEN y.first_day AND y.d
  GROUP BY ALL
),
sums AS (
  SELECT bank_account, d, sum(amount * booked) AS booked, sum(amount * greatest(excess, 0)) AS in_transit,
         sum(amount * greatest(-excess, 0)) AS bank_only, sum(abs(excess)) AS open_items
  FROM items GROUP BY ALL
)
SELECT bank_account, d AS statement_date, bank_balance, opening + coalesce(booked, 0) AS book_balance, coalesce(in_transit, 0) AS in_transit,
       coalesce(bank_only, 0) AS bank_only, CAST(coalesce(open_items, 0) AS BIGINT) AS open_items,
       bank_balance - opening - coalesce(booked, 0) - coalesce(bank_only, 0) + coalesce(in_transit, 0) AS unexplained
FROM balances LEFT JOIN sums USING (bank_account, d)
