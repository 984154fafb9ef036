SELECT reference_key_3, count(*) AS occurrences FROM gl_journal_export GROUP BY 1 HAVING count(*) > 1
