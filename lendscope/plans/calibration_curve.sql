-- Reliability curve in ten equal-width PD bins.
WITH s AS (SELECT DISTINCT model, id, predicted_pd, actual_status FROM pd_scores WHERE predicted_pd BETWEEN 0 AND 1),
b AS (SELECT *, 1 + (CASE WHEN predicted_pd >= 0.1 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.2 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.3 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.4 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.5 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.6 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.7 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.8 THEN 1 ELSE 0 END) + (CASE WHEN predicted_pd >= 0.9 THEN 1 ELSE 0 END) AS bin FROM s)
SELECT model, bin::INTEGER AS bin, count(*)::BIGINT AS facilities, avg(predicted_pd) AS mean_predicted_pd,
       avg(actual_status::DOUBLE) AS observed_default_rate, avg(actual_status::DOUBLE) - avg(predicted_pd) AS gap
FROM b GROUP BY model, bin
