-- Precision and recall per distinct threshold.
WITH s AS (SELECT DISTINCT model, id, predicted_pd, actual_status FROM pd_scores WHERE predicted_pd IS NOT NULL),
per AS (
  SELECT model, predicted_pd AS t, sum(CASE WHEN actual_status = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN actual_status = 0 THEN 1 ELSE 0 END) AS neg, count(*) AS cnt
  FROM s GROUP BY model, predicted_pd),
pts AS (
  SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N,
         sum(cnt) OVER (PARTITION BY model) AS nrows
  FROM per)
SELECT model, t AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall
FROM pts
