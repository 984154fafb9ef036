-- with: silver_sl sl_wide
SELECT * FROM sl_wide
WHERE total_amount_dr IS NULL OR total_amount_dr < 0 OR total_amount_cr IS NULL OR total_amount_cr < 0
   OR reversal_flag_0 IS NULL OR reversal_flag_0 < 0 OR reversal_flag_1 IS NULL OR reversal_flag_1 < 0
