-- with: silver_gl
SELECT company_code, document_number, document_type, posting_date, transaction_code,
       is_deposit_reversal, CASE WHEN upper(document_type) IN ('AB', 'KA', 'SB') THEN 'Yes' ELSE 'No' END AS is_reversal
FROM silver_gl
