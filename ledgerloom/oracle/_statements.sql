statements AS (
  SELECT l.line_id, a.bank_account, l.posting_date, l.value_date, l.reference, l.amount, l.currency,
         l.description, l.source_layout
  FROM (
    SELECT stmt_line_id AS line_id, account_iban AS ext, booking_date AS posting_date, value_date,
           nullif(upper(trim(reference)), '') AS reference, amount, currency, description, 'A' AS source_layout
    FROM bank_feed_a
    UNION ALL
    SELECT entry_no, acct, TRY_CAST(strptime(entry_date, '%d/%m/%Y') AS DATE),
           TRY_CAST(strptime(value_date, '%d/%m/%Y') AS DATE),
           nullif(upper(trim(ref)), ''),
           CASE WHEN dc = 'D' THEN -TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2))
                ELSE TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END,
           CAST(NULL AS VARCHAR), narrative, 'B'
    FROM bank_feed_b
  ) l
  JOIN bank_accounts a ON a.external_number = l.ext
)
