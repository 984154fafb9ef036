WITH lines AS (
  SELECT *, NULL::TIMESTAMP AS extracted_at FROM gl_journal_export
  UNION ALL
  SELECT * EXCLUDE (batch_no, extracted_at), extracted_at FROM gl_journal_delta
),
cleaned AS (SELECT *, trim(replace(amount_in_local_currency, ',', '')) AS digits FROM lines),
readable AS (
  SELECT upper(trim(company_code)) AS company, upper(trim(document_number)) AS document, extracted_at,
         CAST((SELECT l FROM (SELECT cleaned.* EXCLUDE (extracted_at, digits)) l) AS VARCHAR) AS content,
         CASE WHEN regexp_full_match(digits, '[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(digits AS DECIMAL(18,2)) END AS amount
  FROM cleaned WHERE company_code IS NOT NULL AND document_number IS NOT NULL
),
deliveries AS (
  SELECT company, document, extracted_at, list(content ORDER BY content) AS content, count(*) AS lines,
         coalesce(sum(amount) FILTER (amount > 0), 0) AS dr, coalesce(-sum(amount) FILTER (amount < 0), 0) AS cr
  FROM readable GROUP BY ALL
),
compared AS (
  SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY company, document ORDER BY extracted_at NULLS FIRST) AS fresh FROM deliveries
)
SELECT company AS company_code, document AS document_number, CAST(row_number() OVER versions AS INTEGER) AS version_no, extracted_at AS valid_from,
       lead(extracted_at) OVER versions AS valid_to, lines, dr AS amount_dr, cr AS amount_cr
FROM compared WHERE fresh WINDOW versions AS (PARTITION BY company, document ORDER BY extracted_at NULLS FIRST)
