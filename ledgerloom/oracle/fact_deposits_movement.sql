-- with: silver_gl silver_sl fact
SELECT * FROM fact
