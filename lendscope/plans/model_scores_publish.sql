-- Usable scores: every pd_scores row with a predicted PD.
SELECT model, id, predicted_pd, actual_status
FROM pd_scores
WHERE predicted_pd IS NOT NULL
