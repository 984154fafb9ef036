-- with: silver_gl silver_sl fact
SELECT source_system, posting_date,
       upper(trim(coalesce(gl_transaction_code, sl_transaction_code))) AS transaction_code, count(*) AS line_count,
       CAST(coalesce(sum(coalesce(gl_amount_dr, sl_amount_dr)), 0) AS DECIMAL(28,2)) AS amount_dr,
       CAST(coalesce(sum(coalesce(gl_amount_cr, sl_amount_cr)), 0) AS DECIMAL(28,2)) AS amount_cr
FROM fact WHERE posting_date IS NOT NULL AND coalesce(gl_transaction_code, sl_transaction_code) IS NOT NULL
GROUP BY 1, 2, 3
