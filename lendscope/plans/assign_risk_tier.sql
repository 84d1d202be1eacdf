-- PD risk tier per scored facility of the primary model.
WITH t AS (
  SELECT DISTINCT id, predicted_pd, actual_status FROM pd_scores WHERE model = 'boost_primary'),
tt AS (
  SELECT *, CASE WHEN predicted_pd > 0 AND predicted_pd <= 0.10 THEN 1 WHEN predicted_pd > 0.10 AND predicted_pd <= 0.25 THEN 2
                 WHEN predicted_pd > 0.25 AND predicted_pd <= 0.50 THEN 3 WHEN predicted_pd > 0.50 AND predicted_pd <= 1 THEN 4 END AS tier_no
  FROM t)
SELECT id, predicted_pd, actual_status, tier_no::INTEGER AS tier_no, (['prime', 'near-prime', 'subprime', 'high-risk'])[tier_no] AS tier FROM tt
