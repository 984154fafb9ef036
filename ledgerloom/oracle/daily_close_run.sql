-- with: silver_gl silver_sl fact recon
SELECT * FROM recon
