-- with: silver_gl silver_sl fact dim
SELECT * FROM dim
