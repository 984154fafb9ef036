-- with: silver_gl
SELECT company_code, document_number, account, posting_date, amount_dr, amount_cr, transaction_code
FROM silver_gl WHERE amount_dr IS NOT NULL OR amount_cr IS NOT NULL
