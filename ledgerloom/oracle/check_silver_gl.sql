-- with: silver_gl
SELECT rule_name, violations FROM (SELECT
  count(*) FILTER (WHERE account IS NULL OR length(rtrim(account)) <> 7) AS account_length,
  count(*) FILTER (WHERE reference_key_3 IS NULL OR length(rtrim(reference_key_3)) <> 16) AS reference_length,
  count(*) FILTER (WHERE clearing_document IS NULL OR length(rtrim(clearing_document)) <> 10) AS clearing_length,
  count(*) FILTER (WHERE profit_center IS NULL OR length(rtrim(profit_center)) <> 3) AS profit_center_length,
  count(*) FILTER (WHERE cost_center IS NULL OR length(rtrim(cost_center)) <> 3) AS cost_center_length,
  count(*) FILTER (WHERE document_date IS NULL OR document_date < DATE '2020-01-01' OR document_date > DATE '2026-01-15') AS document_date_range,
  count(*) FILTER (WHERE local_currency IS NOT NULL AND upper(rtrim(local_currency)) <> 'USD') AS currency_other,
  count(*) FILTER (WHERE document_type_description = 'N/A') AS type_unlabelled,
  count(*) FILTER (WHERE cleared_open_items_symbol NOT IN ('Open', 'Cleared', 'Posted')) AS status_other,
  count(*) FILTER (WHERE amount_dr IS NULL AND amount_cr IS NULL) AS amount_missing
FROM silver_gl) UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
