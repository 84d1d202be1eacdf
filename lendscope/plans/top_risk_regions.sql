-- The five regions with the highest default rate.
WITH r AS (SELECT region, count(*) AS n, 100e0 * sum(status) / count(*) AS rate FROM loan_book WHERE region IS NOT NULL GROUP BY region),
k AS (SELECT *, row_number() OVER (ORDER BY rate DESC, region) AS rk FROM r)
SELECT rk::INTEGER AS risk_rank, region, n::BIGINT AS facilities, rate AS default_rate_pct FROM k WHERE rk <= 5 ORDER BY rk
