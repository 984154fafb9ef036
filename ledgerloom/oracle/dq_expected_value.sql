-- with: silver_gl
SELECT company_code, document_number, account, posting_date, local_currency
FROM silver_gl WHERE local_currency IS NOT NULL AND upper(rtrim(local_currency)) <> 'USD'
