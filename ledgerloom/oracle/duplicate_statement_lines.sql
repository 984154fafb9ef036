-- with: statements
SELECT bank_account, posting_date, value_date, reference, amount, count(*) AS copies,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM statements GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
