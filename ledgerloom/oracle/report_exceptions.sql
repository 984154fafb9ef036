-- with: silver_gl silver_sl fact recon statements bank_ledger recon_bank
SELECT row_number() OVER (ORDER BY magnitude DESC, recon_type NULLS FIRST, posting_date NULLS FIRST,
         transaction_code NULLS FIRST, bank_account NULLS FIRST, reference NULLS FIRST, stmt_line_id NULLS FIRST,
         gl_document_number NULLS FIRST) AS exception_rank, *
FROM (
  SELECT 'DEPOSITS' AS recon_type, posting_date, transaction_code, CAST(NULL AS VARCHAR) AS bank_account,
         CAST(NULL AS VARCHAR) AS reference, CAST(NULL AS BIGINT) AS stmt_line_id, CAST(NULL AS VARCHAR) AS gl_document_number,
         status, CAST(variance AS DECIMAL(30,2)) AS variance,
         CAST(greatest(abs(variance_dr), abs(variance_cr)) AS DECIMAL(30,2)) AS magnitude
  FROM recon WHERE status <> 'MATCHED'
  UNION ALL
  SELECT 'BANK', posting_date, NULL, bank_account, reference, stmt_line_id, gl_document_number, status,
         CAST(variance AS DECIMAL(30,2)), CAST(abs(variance) AS DECIMAL(30,2))
  FROM recon_bank WHERE status <> 'MATCHED'
) e
