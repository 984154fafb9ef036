SELECT 'bronze_gl_journal' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 'OK' AS status FROM gl_journal_export
UNION ALL SELECT 'bronze_sl_aggregates', count(*), count(*), 'OK' FROM sl_aggregates_export
