-- with: silver_gl silver_sl fact dim
SELECT 'bronze_gl_journal' AS table_name, count(*) AS row_count, CAST(NULL AS DECIMAL(38,2)) AS debit_total,
       CAST(NULL AS DECIMAL(38,2)) AS credit_total FROM gl_journal_export
UNION ALL SELECT 'bronze_sl_aggregates', count(*),
       CAST(coalesce(sum(transaction_total_amount) FILTER (WHERE transaction_category = '0'), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(transaction_total_amount) FILTER (WHERE transaction_category = '1'), 0) AS DECIMAL(38,2)) FROM sl_aggregates_export
UNION ALL SELECT 'silver_gl_journal', count(*), CAST(coalesce(sum(amount_dr), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(amount_cr), 0) AS DECIMAL(38,2)) FROM silver_gl
UNION ALL SELECT 'silver_sl_aggregates', count(*), CAST(coalesce(sum(sl_amount_dr), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(sl_amount_cr), 0) AS DECIMAL(38,2)) FROM silver_sl
UNION ALL SELECT 'fact_deposits_movement', count(*),
       CAST(coalesce(sum(coalesce(gl_amount_dr, 0) + coalesce(sl_amount_dr, 0)), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(coalesce(gl_amount_cr, 0) + coalesce(sl_amount_cr, 0)), 0) AS DECIMAL(38,2)) FROM fact
UNION ALL SELECT 'dim_transaction_codes', count(*), NULL, NULL FROM dim
