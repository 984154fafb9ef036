-- with: silver_gl
rejects AS (
SELECT *, CASE WHEN company_code IS NULL OR document_number IS NULL OR document_type IS NULL
                    OR posting_date IS NULL OR account IS NULL THEN 'missing_required' ELSE 'bad_amount' END AS reason
FROM gl_journal_export
WHERE company_code IS NULL OR document_number IS NULL OR document_type IS NULL OR posting_date IS NULL OR account IS NULL
   OR (amount_in_local_currency IS NOT NULL AND NOT coalesce(
         regexp_full_match(trim(replace(amount_in_local_currency, ',', '')), '[+-]?[0-9]{1,16}(\.[0-9]+)?')
         AND TRY_CAST(trim(replace(amount_in_local_currency, ',', '')) AS DECIMAL(18,2)) IS NOT NULL, false))
),
documents AS (
  SELECT upper(trim(company_code)) AS company_code, upper(trim(document_number)) AS document_number, count(*) AS lines,
         coalesce(sum(amount_dr), 0) AS dr, coalesce(sum(amount_cr), 0) AS cr,
         count(*) FILTER (amount_dr IS NULL AND amount_cr IS NULL) AS lines_without_amount
  FROM silver_gl GROUP BY 1, 2
)
SELECT company_code, document_number, lines, CAST(dr AS DECIMAL(28,2)) AS amount_dr, CAST(cr AS DECIMAL(28,2)) AS amount_cr,
       CAST(dr - cr AS DECIMAL(29,2)) AS difference, lines_without_amount,
       (SELECT count(*) FROM rejects r WHERE upper(trim(r.company_code)) = d.company_code
          AND upper(trim(r.document_number)) = d.document_number) AS rejected_lines
FROM documents d WHERE dr <> cr
