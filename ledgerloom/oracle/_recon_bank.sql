s1 AS (
  SELECT bank_account, posting_date, reference, line_id AS stmt_line_id, amount AS stmt_amount,
         row_number() OVER (PARTITION BY bank_account, posting_date, reference, amount ORDER BY line_id) AS occ
  FROM statements
),
g1 AS (
  SELECT bank_account, posting_date, reference, document_number AS gl_document_number, amount AS gl_amount,
         row_number() OVER (PARTITION BY bank_account, posting_date, reference, amount ORDER BY document_number) AS occ
  FROM bank_ledger
),
pass1 AS (
  SELECT coalesce(s.bank_account, g.bank_account) AS bank_account,
         coalesce(s.posting_date, g.posting_date) AS posting_date,
         coalesce(s.reference, g.reference) AS reference,
         s.stmt_line_id, g.gl_document_number, s.stmt_amount, g.gl_amount
  FROM s1 s FULL OUTER JOIN g1 g
    ON s.bank_account IS NOT DISTINCT FROM g.bank_account AND s.posting_date IS NOT DISTINCT FROM g.posting_date
   AND s.reference IS NOT DISTINCT FROM g.reference AND CAST(s.stmt_amount AS DECIMAL(19,2)) = g.gl_amount
   AND s.occ = g.occ
),
s2 AS (
  SELECT bank_account, posting_date, reference, stmt_line_id, stmt_amount,
         row_number() OVER (PARTITION BY bank_account, posting_date, reference ORDER BY stmt_amount, stmt_line_id) AS occ
  FROM pass1 WHERE gl_document_number IS NULL AND gl_amount IS NULL AND reference IS NOT NULL
),
g2 AS (
  SELECT bank_account, posting_date, reference, gl_document_number, gl_amount,
         row_number() OVER (PARTITION BY bank_account, posting_date, reference ORDER BY gl_amount, gl_document_number) AS occ
  FROM pass1 WHERE stmt_line_id IS NULL AND reference IS NOT NULL
),
pass2 AS (
  SELECT coalesce(s.bank_account, g.bank_account) AS bank_account,
         coalesce(s.posting_date, g.posting_date) AS posting_date,
         coalesce(s.reference, g.reference) AS reference,
         s.stmt_line_id, g.gl_document_number, s.stmt_amount, g.gl_amount,
         CASE WHEN s.stmt_line_id IS NOT NULL AND g.gl_amount IS NOT NULL
              THEN CASE WHEN abs(s.stmt_amount - g.gl_amount) <= 0 THEN 'MATCHED' ELSE 'VARIANCE' END
              WHEN s.stmt_line_id IS NOT NULL THEN 'STMT ONLY' ELSE 'GL ONLY' END AS status
  FROM s2 s FULL OUTER JOIN g2 g
    ON s.bank_account IS NOT DISTINCT FROM g.bank_account AND s.posting_date IS NOT DISTINCT FROM g.posting_date
   AND s.reference = g.reference AND s.occ = g.occ
),
recon_bank AS (
  SELECT *, CAST(coalesce(stmt_amount, 0) - coalesce(gl_amount, 0) AS DECIMAL(20,2)) AS variance FROM (
    SELECT bank_account, posting_date, reference, stmt_line_id, gl_document_number, stmt_amount, gl_amount, 'MATCHED' AS status
    FROM pass1 WHERE stmt_line_id IS NOT NULL AND gl_amount IS NOT NULL
    UNION ALL
    SELECT * FROM pass2
    UNION ALL
    SELECT bank_account, posting_date, reference, stmt_line_id, gl_document_number, stmt_amount, gl_amount,
           CASE WHEN stmt_line_id IS NOT NULL THEN 'STMT ONLY' ELSE 'GL ONLY' END
    FROM pass1 WHERE reference IS NULL AND (stmt_line_id IS NULL OR gl_amount IS NULL)
  ) u
)
