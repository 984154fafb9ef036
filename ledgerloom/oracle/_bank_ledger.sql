bank_ledger AS (
  SELECT a.bank_account, g.posting_date, nullif(upper(trim(g.reference_key_3)), '') AS reference,
         g.document_number, CAST(coalesce(g.amount_dr, 0) - coalesce(g.amount_cr, 0) AS DECIMAL(19,2)) AS amount
  FROM silver_gl g JOIN bank_accounts a ON rtrim(g.account) = a.gl_account
)
