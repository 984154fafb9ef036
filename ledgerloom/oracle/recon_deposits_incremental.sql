-- with: merged_journal silver_gl[gl_journal_export=merged_journal] silver_sl fact recon
SELECT * FROM recon
