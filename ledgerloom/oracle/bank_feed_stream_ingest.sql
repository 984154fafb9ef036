-- with: statements
SELECT * FROM statements
