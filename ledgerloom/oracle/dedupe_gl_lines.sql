SELECT cleared_open_items_symbol, company_code, account, document_number, document_type, document_date, posting_date,
       reference_key_3, amount_in_local_currency, local_currency, tax_code, clearing_document, je_text, profit_center,
       cost_center, transaction_code, count(*) AS copies
FROM gl_journal_export GROUP BY ALL
