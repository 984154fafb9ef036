-- with: silver_gl silver_sl fact recon
SELECT f.*, r.status AS recon_status
FROM fact f JOIN recon r
  ON f.posting_date = r.posting_date AND upper(trim(coalesce(f.gl_transaction_code, f.sl_transaction_code))) = r.transaction_code
WHERE r.status <> 'MATCHED'
