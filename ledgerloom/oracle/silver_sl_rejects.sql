SELECT *, CASE WHEN transaction_posting_date IS NULL OR transaction_posting_date <= DATE '2020-01-01'
                    OR transaction_posting_date > DATE '2026-01-15' THEN 'bad_date' ELSE 'missing_code' END AS reason
FROM sl_aggregates_export
WHERE transaction_posting_date IS NULL OR transaction_posting_date <= DATE '2020-01-01'
   OR transaction_posting_date > DATE '2026-01-15' OR transaction_type_code IS NULL
