rollup AS (
  SELECT business_date AS transaction_posting_date, transaction_type_code, transaction_category,
         transaction_reversal_flag, CAST(sum(amount) AS DECIMAL(28,2)) AS transaction_total_amount,
         count(*) AS txn_count
  FROM (SELECT DISTINCT * FROM sl_transactions) t
  GROUP BY 1, 2, 3, 4
)
