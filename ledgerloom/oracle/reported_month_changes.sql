-- with: merged_journal both_journals silver_gl[gl_journal_export=both_journals]
documents AS (
  SELECT upper(trim(company_code)) AS company_code, rtrim(account) AS account, CAST(date_trunc('month', posting_date) AS DATE) AS month_start,
         upper(trim(document_number)) AS document,
         coalesce(sum(amount_dr) FILTER (tax_code = 'before'), 0) AS dr0, coalesce(sum(amount_cr) FILTER (tax_code = 'before'), 0) AS cr0,
         coalesce(sum(amount_dr) FILTER (tax_code = 'after'), 0) AS dr1, coalesce(sum(amount_cr) FILTER (tax_code = 'after'), 0) AS cr1
  FROM silver_gl GROUP BY ALL
)
SELECT company_code, account, month_start, sum(dr0) AS dr_before, sum(cr0) AS cr_before, sum(dr1) AS dr_after, sum(cr1) AS cr_after,
       sum(dr1) - sum(cr1) - sum(dr0) + sum(cr0) AS net_change, count(*) FILTER (dr0 <> dr1 OR cr0 <> cr1) AS documents
FROM documents GROUP BY ALL HAVING documents > 0
