-- Population stability of credit score between older and recent vintages.
WITH r AS (SELECT CAST(credit_score AS DOUBLE) AS x, year >= 2022 AS recent FROM loan_book WHERE credit_score IS NOT NULL AND year IS NOT NULL),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e FROM r WHERE NOT recent),
b AS (SELECT r.*, 1 + len(list_filter(q.e, lambda v: v < r.x)) AS bin FROM r, q),
c AS (SELECT bin, sum(CASE WHEN NOT recent THEN 1 ELSE 0 END) AS ne, sum(CASE WHEN recent THEN 1 ELSE 0 END) AS na FROM b GROUP BY bin),
t AS (SELECT sum(ne) AS te, sum(na) AS ta FROM c),
g AS (SELECT unnest(range(1, len(e) + 2)) AS bin, e FROM q),
s AS (
  SELECT g.bin, CASE WHEN g.bin > 1 THEN e[g.bin - 1] END AS lower_edge, CASE WHEN g.bin <= len(e) THEN e[g.bin] END AS upper_edge,
         greatest(coalesce(ne::DOUBLE / nullif(te, 0), 0e0), 1e-6) AS expected_share,
         greatest(coalesce(na::DOUBLE / nullif(ta, 0), 0e0), 1e-6) AS actual_share
  FROM g LEFT JOIN c ON g.bin = c.bin, t)
SELECT bin::INTEGER AS bin, lower_edge, upper_edge, expected_share, actual_share,
       (actual_share - expected_share) * ln(actual_share / expected_share) AS contribution,
       sum((actual_share - expected_share) * ln(actual_share / expected_share)) OVER () AS psi
FROM s ORDER BY bin
