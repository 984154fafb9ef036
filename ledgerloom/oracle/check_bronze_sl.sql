SELECT rule_name, violations FROM (SELECT
  count(*) FILTER (WHERE transaction_posting_date IS NULL OR transaction_posting_date < DATE '2020-01-01'
                     OR transaction_posting_date > DATE '2026-01-15') AS date_range,
  count(*) FILTER (WHERE transaction_type_code IS NULL) AS code_null,
  count(*) FILTER (WHERE transaction_category IS NULL OR transaction_category NOT IN ('0', '1')) AS category_domain,
  count(*) FILTER (WHERE transaction_reversal_flag IS NULL OR transaction_reversal_flag NOT IN ('0', '1')) AS flag_domain,
  count(*) FILTER (WHERE transaction_total_amount IS NULL) AS total_null,
  count(*) FILTER (WHERE transaction_total_amount < 0) AS total_negative
FROM sl_aggregates_export) UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
