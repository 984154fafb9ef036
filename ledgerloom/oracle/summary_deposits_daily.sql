-- with: silver_gl silver_sl fact recon
SELECT posting_date,
       CAST(sum(sl_dr - sl_cr) AS DECIMAL(38,2)) AS sl_net, CAST(sum(gl_dr - gl_cr) AS DECIMAL(38,2)) AS gl_net,
       CAST(sum(sl_dr - sl_cr) - sum(gl_dr - gl_cr) AS DECIMAL(38,2)) AS variance,
       count(*) AS codes, count(*) FILTER (WHERE status = 'MATCHED') AS codes_matched,
       CASE WHEN count(*) FILTER (WHERE status <> 'MATCHED') = 0 THEN 'MATCHED' ELSE 'VARIANCE' END AS status
FROM recon GROUP BY posting_date
