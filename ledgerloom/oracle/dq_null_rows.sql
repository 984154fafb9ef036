SELECT * FROM gl_journal_export WHERE posting_date IS NULL
