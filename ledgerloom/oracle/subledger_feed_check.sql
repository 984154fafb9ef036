-- with: rollup
SELECT *, CAST(export_total - txn_total AS DECIMAL(29,2)) AS difference,
       CASE WHEN t_rows = 0 THEN 'EXPORT ONLY' WHEN export_rows = 0 THEN 'TXN ONLY'
            WHEN export_total = txn_total THEN 'MATCHED' ELSE 'DIFFERENT' END AS status
FROM (
  SELECT transaction_posting_date, transaction_type_code, transaction_category, transaction_reversal_flag,
         CAST(coalesce(sum(e_total), 0) AS DECIMAL(28,2)) AS export_total, CAST(sum(e_rows) AS BIGINT) AS export_rows,
         CAST(coalesce(sum(t_total), 0) AS DECIMAL(28,2)) AS txn_total, CAST(coalesce(sum(t_count), 0) AS BIGINT) AS txn_count,
         sum(t_rows) AS t_rows
  FROM (
    SELECT transaction_posting_date, upper(trim(transaction_type_code)) AS transaction_type_code, transaction_category,
           transaction_reversal_flag, coalesce(transaction_total_amount, 0) AS e_total, 1 AS e_rows,
           NULL AS t_total, NULL AS t_count, 0 AS t_rows
    FROM sl_aggregates_export
    UNION ALL
    SELECT transaction_posting_date, upper(trim(transaction_type_code)), transaction_category, transaction_reversal_flag,
           NULL, 0, transaction_total_amount, txn_count, 1
    FROM rollup
  ) u
  GROUP BY 1, 2, 3, 4
) k
