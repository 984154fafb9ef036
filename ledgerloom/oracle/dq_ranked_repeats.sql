SELECT row_number() OVER (ORDER BY count(*) DESC, account ASC NULLS LAST) AS rank, account, count(*) AS occurrences
FROM gl_journal_export GROUP BY account HAVING count(*) > 1
