fact AS (
  SELECT posting_date, transaction_code AS gl_transaction_code, account AS gl_account_num,
         amount_dr AS gl_amount_dr, amount_cr AS gl_amount_cr, is_deposit_reversal AS gl_deposit_reversal,
         CAST(NULL AS VARCHAR) AS sl_transaction_code, CAST(NULL AS DECIMAL(18,2)) AS sl_amount_dr,
         CAST(NULL AS DECIMAL(18,2)) AS sl_amount_cr, CAST(NULL AS VARCHAR) AS sl_deposit_reversal,
         'GL' AS source_system
  FROM silver_gl
  WHERE regexp_matches(upper(transaction_code),
        '^(DPCASHDR|DPCASHCR|DPXFERDR|DPXFERCR|DPCHEQDR|DPCHEQCR|DPWIREDR|DPWIRECR|DPFEESDR|DPINTRCR|DPATMWDR|DPPOSTCR)')
  UNION ALL
  SELECT transaction_posting_date, NULL, NULL, NULL, NULL, NULL,
         transaction_type_code, sl_amount_dr, sl_amount_cr, transaction_reversal_flag, 'SL'
  FROM silver_sl
)
