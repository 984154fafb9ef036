-- with: silver_sl sl_wide
SELECT * FROM sl_wide
