-- with: silver_sl sl_wide
SELECT transaction_posting_date, transaction_code, total_amount_dr, total_amount_cr,
       CASE WHEN total_amount_dr = total_amount_cr THEN 'Yes' ELSE 'No' END AS is_balanced
FROM sl_wide WHERE total_amount_dr >= 0 AND total_amount_cr >= 0
