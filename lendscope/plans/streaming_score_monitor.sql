-- Daily scoring volume, failures, mean PD and high-risk count per model.
SELECT model,
  CAST(timezone('UTC', scored_at) AS DATE) AS score_day,
  count(*) AS scored,
  count(*) FILTER (WHERE predicted_pd IS NULL) AS failed,
  avg(predicted_pd) AS mean_pd,
  count(*) FILTER (WHERE predicted_pd > 0.5) AS high_risk
FROM pd_scores
GROUP BY ALL
