SELECT * FROM gl_journal_export WHERE account IS NULL OR length(rtrim(account)) <> 7
