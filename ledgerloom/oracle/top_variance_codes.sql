-- with: silver_gl silver_sl fact recon
SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, transaction_code) AS INTEGER) AS rank,
       transaction_code, magnitude, days_not_matched
FROM (SELECT transaction_code, CAST(sum(greatest(abs(variance_dr), abs(variance_cr))) AS DECIMAL(38,2)) AS magnitude,
             count(*) FILTER (WHERE status <> 'MATCHED') AS days_not_matched
      FROM recon GROUP BY transaction_code) t
ORDER BY magnitude DESC, transaction_code LIMIT 20
