sl_wide AS (
  SELECT transaction_posting_date, code AS transaction_code,
         CAST(coalesce(sum(sl_amount_dr), 0) AS DECIMAL(28,2)) AS total_amount_dr,
         CAST(coalesce(sum(sl_amount_cr), 0) AS DECIMAL(28,2)) AS total_amount_cr,
         CAST(coalesce(sum(CASE WHEN transaction_reversal_flag = 'Normal'
                                THEN coalesce(sl_amount_dr, 0) + coalesce(sl_amount_cr, 0) END), 0) AS DECIMAL(29,2))
           AS reversal_flag_0,
         CAST(coalesce(sum(CASE WHEN transaction_reversal_flag = 'Reversal'
                                THEN coalesce(sl_amount_dr, 0) + coalesce(sl_amount_cr, 0) END), 0) AS DECIMAL(29,2))
           AS reversal_flag_1
  FROM (
    SELECT *, CASE WHEN transaction_reversal_flag IN ('Normal', 'Reversal')
                   THEN left(upper(trim(transaction_type_code)), length(upper(trim(transaction_type_code))) - 1)
                   ELSE upper(trim(transaction_type_code)) END AS code
    FROM silver_sl
  ) s
  GROUP BY 1, 2
)
