-- with: silver_gl
SELECT company_code, document_number, account, posting_date, local_currency, amount_dr, amount_cr, transaction_code,
       CASE WHEN upper(trim(local_currency)) = 'USD' THEN 'KEPT' ELSE 'REJECTED' END AS currency_status
FROM silver_gl
