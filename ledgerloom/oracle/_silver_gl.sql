silver_gl AS (
  SELECT
    CASE WHEN cleared_open_items_symbol IS NULL THEN 'Open'
         WHEN contains(lower(cleared_open_items_symbol), 'cleared') THEN 'Cleared'
         WHEN contains(lower(cleared_open_items_symbol), 'posted') THEN 'Posted'
         ELSE cleared_open_items_symbol END AS cleared_open_items_symbol,
    company_code, account, document_number,
    upper(document_type) AS document_type,
    CASE upper(document_type)
      WHEN 'SA' THEN 'Manual Journal Entry' WHEN 'ZA' THEN 'Automated Journal Entry'
      WHEN 'SB' THEN 'Batch Journal Entry' WHEN 'AB' THEN 'Reversal - Journal Entry'
      WHEN 'KR' THEN 'Vendor Invoice' WHEN 'KZ' THEN 'Vendor Payment' WHEN 'WE' THEN 'Goods Receipt'
      WHEN 'RE' THEN 'MIR7 - Park' WHEN 'KA' THEN 'Reversal - Vendor Invoice' ELSE 'N/A' END
      AS document_type_description,
    document_date, posting_date,
    CASE WHEN date_trunc('month', posting_date) > date_trunc('month', document_date) THEN 'Yes' ELSE 'No' END
      AS is_prior_period_adjustment,
    reference_key_3,
    CASE WHEN amt > 0 THEN amt END AS amount_dr,
    CASE WHEN amt < 0 THEN -amt END AS amount_cr,
    local_currency, tax_code, clearing_document, je_text, profit_center, cost_center, transaction_code,
    CASE WHEN in_scope AND right(transaction_code, 1) = '1' THEN 'Reversal'
         WHEN in_scope AND right(transaction_code, 1) = '0' THEN 'Normal' END AS is_deposit_reversal,
    TIMESTAMP '2026-01-15 12:00:00' AS dwh_create_date,
    'gl_journal_export' AS dwh_source_file
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(replace(amount_in_local_currency, ',', '')), '[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)')
           THEN TRY_CAST(trim(replace(amount_in_local_currency, ',', '')) AS DECIMAL(18,2)) END AS amt,
      coalesce(regexp_matches(upper(transaction_code),
        '^(DPCASHDR|DPCASHCR|DPXFERDR|DPXFERCR|DPCHEQDR|DPCHEQCR|DPWIREDR|DPWIRECR|DPFEESDR|DPINTRCR|DPATMWDR|DPPOSTCR)'),
        false) AS in_scope
    FROM gl_journal_export
  ) g
  WHERE company_code IS NOT NULL AND document_number IS NOT NULL AND document_type IS NOT NULL
    AND posting_date IS NOT NULL AND account IS NOT NULL
    AND NOT (amount_in_local_currency IS NOT NULL AND amt IS NULL)
)
