SELECT column_name, CAST(declared_width AS INTEGER) AS declared_width, CAST(max_length AS INTEGER) AS max_length, violations FROM (
  SELECT 'cleared_open_items_symbol' AS column_name, 50 AS declared_width, max(length(cleared_open_items_symbol)) AS max_length, count(*) FILTER (WHERE length(cleared_open_items_symbol) > 50) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'company_code' AS column_name, 20 AS declared_width, max(length(company_code)) AS max_length, count(*) FILTER (WHERE length(company_code) > 20) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'account' AS column_name, 20 AS declared_width, max(length(account)) AS max_length, count(*) FILTER (WHERE length(account) > 20) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'document_number' AS column_name, 50 AS declared_width, max(length(document_number)) AS max_length, count(*) FILTER (WHERE length(document_number) > 50) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'document_type' AS column_name, 10 AS declared_width, max(length(document_type)) AS max_length, count(*) FILTER (WHERE length(document_type) > 10) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'reference_key_3' AS column_name, 50 AS declared_width, max(length(reference_key_3)) AS max_length, count(*) FILTER (WHERE length(reference_key_3) > 50) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'amount_in_local_currency' AS column_name, 30 AS declared_width, max(length(amount_in_local_currency)) AS max_length, count(*) FILTER (WHERE length(amount_in_local_currency) > 30) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'local_currency' AS column_name, 10 AS declared_width, max(length(local_currency)) AS max_length, count(*) FILTER (WHERE length(local_currency) > 10) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'tax_code' AS column_name, 10 AS declared_width, max(length(tax_code)) AS max_length, count(*) FILTER (WHERE length(tax_code) > 10) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'clearing_document' AS column_name, 30 AS declared_width, max(length(clearing_document)) AS max_length, count(*) FILTER (WHERE length(clearing_document) > 30) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'je_text' AS column_name, 300 AS declared_width, max(length(je_text)) AS max_length, count(*) FILTER (WHERE length(je_text) > 300) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'profit_center' AS column_name, 10 AS declared_width, max(length(profit_center)) AS max_length, count(*) FILTER (WHERE length(profit_center) > 10) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'cost_center' AS column_name, 10 AS declared_width, max(length(cost_center)) AS max_length, count(*) FILTER (WHERE length(cost_center) > 10) AS violations FROM gl_journal_export
UNION ALL
  SELECT 'transaction_code' AS column_name, 50 AS declared_width, max(length(transaction_code)) AS max_length, count(*) FILTER (WHERE length(transaction_code) > 50) AS violations FROM gl_journal_export
) t
