-- with: rollup
SELECT * FROM rollup
