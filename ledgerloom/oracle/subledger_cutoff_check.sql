SELECT *, CASE WHEN on_time_count + late_count = 0 THEN 'EXPORT ONLY'
               WHEN export_rows = 0 AND on_time_count = 0 THEN 'LATE ARRIVALS'
               WHEN export_rows = 0 THEN 'TXN ONLY'
               WHEN export_total = on_time_total + late_total THEN 'MATCHED'
               WHEN late_count > 0 AND export_total = on_time_total THEN 'LATE ARRIVALS'
               ELSE 'DIFFERENT' END AS status
FROM (
  SELECT transaction_posting_date, transaction_type_code, transaction_category, transaction_reversal_flag,
         CAST(coalesce(sum(e_total), 0) AS DECIMAL(28,2)) AS export_total, CAST(sum(e_rows) AS BIGINT) AS export_rows,
         CAST(coalesce(sum(on_time), 0) AS DECIMAL(28,2)) AS on_time_total, CAST(sum(on_time_n) AS BIGINT) AS on_time_count,
         CAST(coalesce(sum(late), 0) AS DECIMAL(28,2)) AS late_total, CAST(sum(late_n) AS BIGINT) AS late_count
  FROM (
    SELECT transaction_posting_date, upper(trim(transaction_type_code)) AS transaction_type_code, transaction_category,
           transaction_reversal_flag, coalesce(transaction_total_amount, 0) AS e_total, 1 AS e_rows,
           NULL AS on_time, NULL AS late, 0 AS on_time_n, 0 AS late_n
    FROM sl_aggregates_export
    UNION ALL
    SELECT business_date, upper(trim(transaction_type_code)), transaction_category, transaction_reversal_flag, NULL, 0,
           CASE WHEN ingested_at < CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR THEN amount END,
           CASE WHEN ingested_at >= CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR THEN amount END,
           CASE WHEN ingested_at < CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR THEN 1 ELSE 0 END,
           CASE WHEN ingested_at >= CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR THEN 1 ELSE 0 END
    FROM (SELECT DISTINCT * FROM sl_transactions) t
  ) u
  GROUP BY 1, 2, 3, 4
) k
