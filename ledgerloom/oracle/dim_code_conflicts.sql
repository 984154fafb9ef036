-- with: silver_gl silver_sl fact dim
SELECT transaction_code, count(*) AS dim_rows,
       list_sort(list_distinct(list(normal_or_reversal) FILTER (WHERE normal_or_reversal IS NOT NULL))) AS labels,
       list_sort(list_distinct(list(source_system))) AS sources
FROM dim GROUP BY transaction_code HAVING count(*) >= 2
