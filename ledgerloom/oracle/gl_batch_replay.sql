WITH valid AS (
  SELECT *, upper(trim(company_code)) AS k1, upper(trim(document_number)) AS k2
  FROM gl_journal_delta
  WHERE upper(trim(company_code)) IS NOT NULL AND upper(trim(document_number)) IS NOT NULL
),
batches AS (SELECT DISTINCT batch_no FROM gl_journal_delta),
last_batch AS (
  -- per replay step b and document: the last batch up to b that carried it
  SELECT b.batch_no AS step, v.k1, v.k2, max(v.batch_no) AS src
  FROM batches b JOIN valid v ON v.batch_no <= b.batch_no
  GROUP BY 1, 2, 3
),
current_rows AS (
  SELECT l.step, count(*) AS n
  FROM last_batch l JOIN valid v ON v.k1 = l.k1 AND v.k2 = l.k2 AND v.batch_no = l.src
  WHERE v.extracted_at = (SELECT max(extracted_at) FROM valid x
                          WHERE x.k1 = l.k1 AND x.k2 = l.k2 AND x.batch_no = l.src)
  GROUP BY 1
),
kept_rows AS (
  SELECT b.batch_no AS step, count(*) AS n
  FROM batches b JOIN gl_journal_export e ON true
  WHERE NOT EXISTS (SELECT 1 FROM last_batch l WHERE l.step = b.batch_no
                    AND l.k1 = upper(trim(e.company_code)) AND l.k2 = upper(trim(e.document_number)))
  GROUP BY 1
)
SELECT CAST(b.batch_no AS INTEGER) AS batch_no,
       (SELECT count(*) FROM (SELECT DISTINCT k1, k2 FROM valid v WHERE v.batch_no = b.batch_no)) AS documents_applied,
       coalesce(k.n, 0) + coalesce(c.n, 0) AS lines_in_target
FROM batches b LEFT JOIN kept_rows k ON k.step = b.batch_no LEFT JOIN current_rows c ON c.step = b.batch_no
