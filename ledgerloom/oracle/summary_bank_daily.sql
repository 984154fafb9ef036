-- with: silver_gl statements bank_ledger recon_bank
SELECT bank_account, posting_date,
       CAST(coalesce(sum(stmt_amount), 0) AS DECIMAL(28,2)) AS stmt_total, CAST(coalesce(sum(gl_amount), 0) AS DECIMAL(29,2)) AS gl_total,
       CAST(coalesce(sum(stmt_amount), 0) - coalesce(sum(gl_amount), 0) AS DECIMAL(30,2)) AS variance,
       count(*) AS lines, count(*) FILTER (WHERE status = 'MATCHED') AS lines_matched,
       CASE WHEN count(*) = count(*) FILTER (WHERE status = 'MATCHED') THEN 'MATCHED' ELSE 'VARIANCE' END AS status
FROM recon_bank GROUP BY 1, 2
