-- Cumulative gains and lift per PD decile.
WITH s AS (SELECT DISTINCT model, id, predicted_pd, actual_status FROM pd_scores WHERE predicted_pd IS NOT NULL),
d AS (SELECT *, ntile(10) OVER (PARTITION BY model ORDER BY predicted_pd DESC, id) AS dec, count(*) OVER (PARTITION BY model) AS n FROM s),
g AS (SELECT model, dec, count(*) AS total, sum(CASE WHEN actual_status = 1 THEN 1 ELSE 0 END) AS dc, avg(predicted_pd) AS apd, max(n) AS n FROM d GROUP BY model, dec),
c AS (SELECT *, sum(total) OVER (PARTITION BY model ORDER BY dec ROWS UNBOUNDED PRECEDING) AS cf,
             sum(dc) OVER (PARTITION BY model ORDER BY dec ROWS UNBOUNDED PRECEDING) AS cd,
             sum(dc) OVER (PARTITION BY model) AS alld FROM g)
SELECT model, dec::INTEGER AS pd_decile, total::BIGINT AS total, dc::BIGINT AS defaults_captured,
       round(CAST((100e0 * apd) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_predicted_pd_pct, round(CAST((100e0 * dc / total) AS DECIMAL(30,9)), 2)::DOUBLE AS observed_default_rate_pct,
       cf::BIGINT AS cumulative_facilities, cd::BIGINT AS cumulative_defaults,
       round(CAST((100e0 * (cd::DOUBLE / nullif(alld, 0))) AS DECIMAL(30,9)), 2)::DOUBLE AS cumulative_default_capture_pct,
       round(CAST(((cd::DOUBLE / nullif(alld, 0)) / (cf::DOUBLE / n)) AS DECIMAL(30,9)), 2)::DOUBLE AS lift
FROM c ORDER BY model, dec
