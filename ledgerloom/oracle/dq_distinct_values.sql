-- with: silver_gl
SELECT document_type, document_type_description, count(*) AS lines FROM silver_gl GROUP BY 1, 2
