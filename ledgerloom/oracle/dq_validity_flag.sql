-- with: silver_gl
SELECT company_code, document_number, account, posting_date, transaction_code,
       CAST(CASE WHEN coalesce(length(rtrim(account)) = 7 AND length(rtrim(reference_key_3)) = 16
                      AND length(rtrim(profit_center)) = 3 AND upper(rtrim(local_currency)) = 'USD'
                      AND (amount_dr IS NOT NULL OR amount_cr IS NOT NULL), false) THEN 1 ELSE 0 END AS TINYINT) AS dwh_is_valid
FROM silver_gl
