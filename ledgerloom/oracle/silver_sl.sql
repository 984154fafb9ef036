-- with: silver_sl
SELECT * FROM silver_sl
