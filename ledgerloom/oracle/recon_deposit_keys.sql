-- with: silver_gl silver_sl fact recon
SELECT row_number() OVER (ORDER BY posting_date, transaction_code) AS recon_key,
       posting_date, transaction_code, status FROM recon
