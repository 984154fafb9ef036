silver_sl AS (
  SELECT
    transaction_posting_date,
    CASE WHEN transaction_reversal_flag IN ('0', '1') THEN transaction_type_code || transaction_reversal_flag
         ELSE transaction_type_code END AS transaction_type_code,
    CASE transaction_category WHEN '0' THEN 'Debit' WHEN '1' THEN 'Credit' END AS transaction_category,
    CASE transaction_reversal_flag WHEN '0' THEN 'Normal' WHEN '1' THEN 'Reversal' END AS transaction_reversal_flag,
    CASE WHEN transaction_category = '0' THEN transaction_total_amount END AS sl_amount_dr,
    CASE WHEN transaction_category = '1' THEN transaction_total_amount END AS sl_amount_cr,
    TIMESTAMP '2026-01-15 12:00:00' AS dwh_create_date,
    'sl_aggregates_export' AS dwh_source_file
  FROM sl_aggregates_export
  WHERE transaction_posting_date > DATE '2020-01-01'
    AND CAST(transaction_posting_date AS TIMESTAMP) < TIMESTAMP '2026-01-15 12:00:00'
    AND transaction_type_code IS NOT NULL
)
