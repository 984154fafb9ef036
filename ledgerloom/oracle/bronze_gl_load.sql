SELECT * FROM gl_journal_export
