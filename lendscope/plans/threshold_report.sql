-- Confusion counts and metrics per model and cut-off.
WITH s AS (SELECT DISTINCT model, id, predicted_pd, actual_status FROM pd_scores WHERE predicted_pd IS NOT NULL),
k AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS cutoff),
c AS (
  SELECT model, cutoff,
         sum(CASE WHEN predicted_pd >= cutoff AND actual_status = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN predicted_pd >= cutoff AND actual_status = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN predicted_pd < cutoff AND actual_status = 0 THEN 1 ELSE 0 END) AS tn,
         sum(CASE WHEN predicted_pd < cutoff AND actual_status = 1 THEN 1 ELSE 0 END) AS fn
  FROM s, k GROUP BY model, cutoff),
r AS (
  SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS p1, tp::DOUBLE / nullif(tp + fn, 0) AS r1,
         tn::DOUBLE / nullif(tn + fn, 0) AS p0, tn::DOUBLE / nullif(tn + fp, 0) AS r0 FROM c)
SELECT model, cutoff, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       (tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS accuracy, p1 AS precision, r1 AS recall,
       2e0 * p1 * r1 / nullif(p1 + r1, 0) AS f1, p0 AS precision_0, r0 AS recall_0, 2e0 * p0 * r0 / nullif(p0 + r0, 0) AS f1_0
FROM r
