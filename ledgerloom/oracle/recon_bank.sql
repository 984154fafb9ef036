-- with: silver_gl statements bank_ledger recon_bank
SELECT bank_account, posting_date, reference, stmt_line_id, gl_document_number,
       stmt_amount, gl_amount, variance, status FROM recon_bank
