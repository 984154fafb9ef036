recon AS (
  SELECT posting_date, transaction_code, gl_rows, sl_rows, gl_dr, gl_cr, sl_dr, sl_cr,
         CAST(sl_dr - gl_dr AS DECIMAL(29,2)) AS variance_dr,
         CAST(sl_cr - gl_cr AS DECIMAL(29,2)) AS variance_cr,
         CAST((sl_dr - gl_dr) - (sl_cr - gl_cr) AS DECIMAL(30,2)) AS variance,
         CASE WHEN gl_rows = 0 THEN 'SL ONLY' WHEN sl_rows = 0 THEN 'GL ONLY'
              WHEN abs(sl_dr - gl_dr) <= 0 AND abs(sl_cr - gl_cr) <= 0 THEN 'MATCHED'
              ELSE 'VARIANCE' END AS status
  FROM (
    SELECT posting_date, upper(trim(coalesce(gl_transaction_code, sl_transaction_code))) AS transaction_code,
           count(*) FILTER (WHERE source_system = 'GL') AS gl_rows,
           count(*) FILTER (WHERE source_system = 'SL') AS sl_rows,
           CAST(coalesce(sum(gl_amount_dr), 0) AS DECIMAL(28,2)) AS gl_dr,
           CAST(coalesce(sum(gl_amount_cr), 0) AS DECIMAL(28,2)) AS gl_cr,
           CAST(coalesce(sum(sl_amount_dr), 0) AS DECIMAL(28,2)) AS sl_dr,
           CAST(coalesce(sum(sl_amount_cr), 0) AS DECIMAL(28,2)) AS sl_cr
    FROM fact
    WHERE posting_date IS NOT NULL AND coalesce(gl_transaction_code, sl_transaction_code) IS NOT NULL
    GROUP BY 1, 2
  ) t
)
