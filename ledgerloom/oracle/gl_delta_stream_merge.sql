-- with: merged_journal
SELECT * FROM merged_journal
