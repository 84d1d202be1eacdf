-- Champion model by AUC.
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
, m AS (
  SELECT model, max(P) AS P, max(N) AS N, max(nrows) AS nrows,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * tp - pos))::DOUBLE / (2e0 * max(P)::DOUBLE * max(N)) END AS auc,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN greatest(max(tp::DOUBLE / P - fp::DOUBLE / N), 0e0) END AS ks,
         CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE / P * (tp::DOUBLE / (tp + fp))) END AS ap,
         arg_max(t, (tp * N - fp * P, t)) AS kt, arg_max(tp, (tp * N - fp * P, t)) AS ktp, arg_max(fp, (tp * N - fp * P, t)) AS kfp
  FROM pts GROUP BY model)
SELECT m.model, auc, 2e0 * auc - 1 AS gini, c.train_order::INTEGER AS train_order
FROM m LEFT JOIN model_catalog c ON m.model = c.model WHERE auc IS NOT NULL
ORDER BY auc DESC, c.train_order ASC NULLS LAST, m.model LIMIT 1
