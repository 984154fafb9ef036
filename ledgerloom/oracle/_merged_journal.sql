delta_valid AS (
  SELECT *, upper(trim(company_code)) AS k1, upper(trim(document_number)) AS k2
  FROM gl_journal_delta
  WHERE upper(trim(company_code)) IS NOT NULL AND upper(trim(document_number)) IS NOT NULL
),
delta_current AS (
  SELECT * FROM delta_valid d
  WHERE extracted_at = (SELECT max(extracted_at) FROM delta_valid x WHERE x.k1 = d.k1 AND x.k2 = d.k2)
),
merged_journal AS (
  SELECT e.* FROM gl_journal_export e
  WHERE NOT EXISTS (SELECT 1 FROM delta_valid d
                    WHERE d.k1 = upper(trim(e.company_code)) AND d.k2 = upper(trim(e.document_number)))
  UNION ALL
  SELECT cleared_open_items_symbol, company_code, account, document_number, document_type, document_date,
         posting_date, reference_key_3, amount_in_local_currency, local_currency, tax_code, clearing_document,
         je_text, profit_center, cost_center, transaction_code
  FROM delta_current
)
