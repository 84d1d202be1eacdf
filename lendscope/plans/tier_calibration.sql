-- Predicted against observed default rate per tier.
WITH t AS (
  SELECT DISTINCT id, predicted_pd, actual_status FROM pd_scores WHERE model = 'boost_primary'),
tt AS (
  SELECT *, CASE WHEN predicted_pd > 0 AND predicted_pd <= 0.10 THEN 1 WHEN predicted_pd > 0.10 AND predicted_pd <= 0.25 THEN 2
                 WHEN predicted_pd > 0.25 AND predicted_pd <= 0.50 THEN 3 WHEN predicted_pd > 0.50 AND predicted_pd <= 1 THEN 4 END AS tier_no
  FROM t)
, c AS (
  SELECT tier_no, count(*) AS n, 100e0 * avg(actual_status) AS obs, 100e0 * avg(predicted_pd) AS pred
  FROM tt WHERE tier_no IS NOT NULL GROUP BY tier_no)
SELECT tier_no::INTEGER AS tier_no, (['prime', 'near-prime', 'subprime', 'high-risk'])[tier_no] AS tier, n::BIGINT AS facilities, obs AS observed_default_rate_pct,
       pred AS mean_predicted_pd_pct, 100e0 * n / sum(n) OVER () AS share_pct
FROM c ORDER BY tier_no
