SELECT *, CASE WHEN company_code IS NULL OR document_number IS NULL OR document_type IS NULL
                    OR posting_date IS NULL OR account IS NULL THEN 'missing_required' ELSE 'bad_amount' END AS reason
FROM gl_journal_export
WHERE company_code IS NULL OR document_number IS NULL OR document_type IS NULL OR posting_date IS NULL OR account IS NULL
   OR (amount_in_local_currency IS NOT NULL AND NOT coalesce(
         regexp_full_match(trim(replace(amount_in_local_currency, ',', '')), '[+-]?[0-9]{1,16}(\.[0-9]+)?')
         AND TRY_CAST(trim(replace(amount_in_local_currency, ',', '')) AS DECIMAL(18,2)) IS NOT NULL, false))
