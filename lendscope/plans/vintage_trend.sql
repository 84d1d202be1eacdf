-- Default trend per origination year.
WITH y AS (
  SELECT year, count(*) AS originations, sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS defaults,
         sum(loan_amount) AS e
  FROM loan_book WHERE year IS NOT NULL GROUP BY year),
r AS (SELECT *, round(CAST((100e0 * defaults / originations) AS DECIMAL(30,9)), 2)::DOUBLE AS rate FROM y)
SELECT year::INTEGER AS year, originations::BIGINT AS originations, defaults::BIGINT AS defaults,
       rate AS default_rate_pct,
       round(CAST((e / 1e6) AS DECIMAL(30,9)), 2)::DOUBLE AS total_exposure_musd,
       (sum(defaults) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_defaults,
       round(CAST((avg(rate) OVER (ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DECIMAL(30,9)), 2)::DOUBLE AS rolling_3yr_avg_pd_pct,
       rate - lag(rate) OVER (ORDER BY year) AS yoy_pd_change_pp
FROM r ORDER BY year
