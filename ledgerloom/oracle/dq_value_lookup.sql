SELECT * FROM gl_journal_export WHERE tax_code = 'E9'
