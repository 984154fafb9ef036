-- with: silver_gl silver_sl fact dim
SELECT 'fact_deposits_movement' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE source_system = 'GL') AS gl_rows, count(*) FILTER (WHERE source_system = 'SL') AS sl_rows FROM fact
UNION ALL
SELECT 'dim_transaction_codes', count(*), count(*) FILTER (WHERE source_system = 'GL'), count(*) FILTER (WHERE source_system = 'SL') FROM dim
