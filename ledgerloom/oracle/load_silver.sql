-- with: silver_gl silver_sl
SELECT 'silver_gl_journal' AS table_name, (SELECT count(*) FROM gl_journal_export) AS rows_in,
       (SELECT count(*) FROM silver_gl) AS rows_out,
       (SELECT count(*) FROM gl_journal_export) - (SELECT count(*) FROM silver_gl) AS rows_rejected
UNION ALL
SELECT 'silver_sl_aggregates', (SELECT count(*) FROM sl_aggregates_export), (SELECT count(*) FROM silver_sl),
       (SELECT count(*) FROM sl_aggregates_export) - (SELECT count(*) FROM silver_sl)
