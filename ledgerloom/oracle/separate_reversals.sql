-- with: silver_gl silver_sl fact
SELECT posting_date, source_system,
       upper(trim(coalesce(gl_transaction_code, sl_transaction_code))) AS transaction_code,
       CASE WHEN source_system = 'GL' THEN gl_deposit_reversal ELSE sl_deposit_reversal END AS reversal_group,
       CAST(CASE WHEN source_system = 'GL' THEN coalesce(gl_amount_dr, 0) - coalesce(gl_amount_cr, 0)
                 ELSE coalesce(sl_amount_dr, 0) - coalesce(sl_amount_cr, 0) END AS DECIMAL(19,2)) AS signed_amount
FROM fact
