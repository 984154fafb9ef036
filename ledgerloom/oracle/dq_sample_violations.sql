SELECT CAST(row_number() OVER (ORDER BY document_number NULLS FIRST, reference_key_3 NULLS FIRST,
       account NULLS FIRST, amount_in_local_currency NULLS FIRST) AS INTEGER) AS row_number,
       document_number, reference_key_3, account, amount_in_local_currency
FROM gl_journal_export WHERE reference_key_3 IS NOT NULL AND length(rtrim(reference_key_3)) <> 16
ORDER BY 1 LIMIT 100
