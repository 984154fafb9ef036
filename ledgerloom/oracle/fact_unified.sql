-- with: silver_gl silver_sl fact sl_wide
SELECT posting_date,
       left(upper(trim(gl_transaction_code)), length(upper(trim(gl_transaction_code))) - 1) AS transaction_code,
       gl_account_num, gl_amount_dr, gl_amount_cr, CAST(NULL AS DECIMAL(28,2)) AS sl_amount_dr,
       CAST(NULL AS DECIMAL(28,2)) AS sl_amount_cr, CAST(NULL AS DECIMAL(29,2)) AS sl_normal_amount,
       CAST(NULL AS DECIMAL(29,2)) AS sl_reversal_amount, 'GL' AS source_system
FROM fact WHERE source_system = 'GL'
UNION ALL
SELECT transaction_posting_date, transaction_code, NULL, NULL, NULL, total_amount_dr, total_amount_cr,
       reversal_flag_0, reversal_flag_1, 'SL'
FROM sl_wide
