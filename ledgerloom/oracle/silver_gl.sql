-- with: silver_gl
SELECT * FROM silver_gl
