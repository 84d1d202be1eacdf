-- Discrimination per model and origination year.
WITH s AS (
  SELECT DISTINCT p.model, p.id, p.predicted_pd, p.actual_status, b.year
  FROM pd_scores p JOIN loan_book b ON p.id = b.id WHERE p.predicted_pd IS NOT NULL AND b.year IS NOT NULL),
per AS (
  SELECT model, year, predicted_pd AS t, sum(CASE WHEN actual_status = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN actual_status = 0 THEN 1 ELSE 0 END) AS neg
  FROM s GROUP BY 1, 2, 3),
pts AS (
  SELECT *, sum(pos) OVER (PARTITION BY model, year ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(pos) OVER (PARTITION BY model, year) AS P, sum(neg) OVER (PARTITION BY model, year) AS N FROM per),
a AS (
  SELECT model, year, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * tp - pos))::DOUBLE / (2e0 * max(P)::DOUBLE * max(N)) END AS auc
  FROM pts GROUP BY 1, 2),
c AS (SELECT model, year, count(*) AS scored, sum(CASE WHEN actual_status = 1 THEN 1 ELSE 0 END) AS d,
             100e0 * avg(actual_status) AS r FROM s GROUP BY 1, 2)
SELECT c.model, c.year, scored::BIGINT AS scored, d::BIGINT AS defaults, r AS default_rate_pct, auc, 2e0 * auc - 1 AS gini
FROM c JOIN a ON c.model = a.model AND c.year = a.year
