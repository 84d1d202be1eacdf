-- Class weights under the two schemes.
WITH c AS (SELECT sum(CASE WHEN status = 0 THEN 1 ELSE 0 END) AS n0, sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS n1 FROM loan_book)
SELECT 'pos_ratio' AS scheme, 0 AS status, n0::BIGINT AS rows, CASE WHEN n0 > 0 THEN 1e0 END AS weight FROM c
UNION ALL SELECT 'pos_ratio', 1, n1::BIGINT, CASE WHEN n1 > 0 THEN n0::DOUBLE / n1 END FROM c
UNION ALL SELECT 'balanced', 0, n0::BIGINT, CASE WHEN n0 > 0 THEN (n0 + n1)::DOUBLE / (2e0 * n0) END FROM c
UNION ALL SELECT 'balanced', 1, n1::BIGINT, CASE WHEN n1 > 0 THEN (n0 + n1)::DOUBLE / (2e0 * n1) END FROM c
