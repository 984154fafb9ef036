-- with: silver_gl
SELECT g.company_code, g.document_number, g.account, g.posting_date, g.amount_dr, g.amount_cr, g.profit_center,
       g.transaction_code, a.account_name, a.account_group, p.branch_name, p.region
FROM silver_gl g LEFT JOIN gl_accounts a ON rtrim(g.account) = a.account
LEFT JOIN profit_centres p ON g.profit_center = p.profit_center
