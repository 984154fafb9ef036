both_journals AS (  -- the tax code, which no total needs, tells the two apart
  SELECT * REPLACE ('before' AS tax_code) FROM gl_journal_export
  UNION ALL
  SELECT * REPLACE ('after' AS tax_code) FROM merged_journal
)
