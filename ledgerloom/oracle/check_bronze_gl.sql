SELECT rule_name, violations FROM (SELECT
  count(*) FILTER (WHERE company_code IS NULL) AS company_code_null,
  count(*) FILTER (WHERE account IS NULL) AS account_null,
  count(*) FILTER (WHERE document_number IS NULL) AS document_number_null,
  count(*) FILTER (WHERE document_type IS NULL) AS document_type_null,
  count(*) FILTER (WHERE posting_date IS NULL) AS posting_date_null,
  count(*) FILTER (WHERE amount_in_local_currency IS NULL) AS amount_null,
  count(*) FILTER (WHERE transaction_code IS NULL) AS transaction_code_null,
  count(*) FILTER (WHERE account IS NULL OR length(rtrim(account)) <> 7) AS account_length,
  count(*) FILTER (WHERE reference_key_3 IS NULL OR length(rtrim(reference_key_3)) <> 16) AS reference_length,
  count(*) FILTER (WHERE clearing_document IS NULL OR length(rtrim(clearing_document)) <> 10) AS clearing_length,
  count(*) FILTER (WHERE profit_center IS NULL OR length(rtrim(profit_center)) <> 3) AS profit_center_length,
  count(*) FILTER (WHERE cost_center IS NULL OR length(rtrim(cost_center)) <> 3) AS cost_center_length,
  count(*) FILTER (WHERE document_date IS NULL OR document_date < DATE '2025-01-01' OR document_date > DATE '2026-01-15') AS document_date_range,
  count(*) FILTER (WHERE contains(amount_in_local_currency, '"')) AS amount_quote,
  count(*) FILTER (WHERE local_currency IS NOT NULL AND upper(rtrim(local_currency)) <> 'USD') AS currency_other
FROM gl_journal_export) UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
