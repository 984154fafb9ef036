-- with: silver_gl bank_ledger
SELECT * FROM bank_ledger
