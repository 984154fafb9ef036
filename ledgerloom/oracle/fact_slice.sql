-- with: silver_gl silver_sl fact
SELECT * FROM fact
WHERE posting_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  AND ((source_system = 'GL' AND rtrim(gl_account_num) IN ('2100101', '2100102') AND gl_deposit_reversal = 'Normal')
    OR (source_system = 'SL' AND sl_deposit_reversal = 'Normal'))
