dim AS (
  SELECT coalesce(g.code, s.code) AS transaction_code,
         left(coalesce(g.code, s.code), length(coalesce(g.code, s.code)) - 1) AS transaction_base_code,
         CASE WHEN g.code IS NOT NULL THEN g.label ELSE s.label END AS normal_or_reversal,
         CASE WHEN g.code IS NOT NULL AND s.code IS NOT NULL THEN 'Both' WHEN g.code IS NOT NULL THEN 'GL' ELSE 'SL' END
           AS source_system,
         true AS is_active, TIMESTAMP '2026-01-15 12:00:00' AS date_created
  FROM (SELECT DISTINCT upper(trim(gl_transaction_code)) AS code, gl_deposit_reversal AS label
        FROM fact WHERE source_system = 'GL' AND gl_transaction_code IS NOT NULL) g
  FULL OUTER JOIN
       (SELECT DISTINCT upper(trim(transaction_type_code)) AS code, transaction_reversal_flag AS label
        FROM silver_sl WHERE transaction_type_code IS NOT NULL) s
  ON g.code = s.code
)
