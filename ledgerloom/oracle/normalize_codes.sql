SELECT raw_code, upper(trim(raw_code)) AS normalised_code, sum(g) AS gl_lines, sum(s) AS sl_rows FROM (
  SELECT transaction_code AS raw_code, 1 AS g, 0 AS s FROM gl_journal_export
  UNION ALL SELECT transaction_type_code, 0, 1 FROM sl_aggregates_export
) u WHERE raw_code IS NOT NULL GROUP BY raw_code
