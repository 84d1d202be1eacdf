-- Regional concentration of facilities and exposure.
WITH r AS (
  SELECT region, count(*) AS n, round(CAST((100e0 * sum(status) / count(*)) AS DECIMAL(30,9)), 2)::DOUBLE AS rate,
         round(CAST((sum(loan_amount) / 1e6) AS DECIMAL(30,9)), 2)::DOUBLE AS musd, avg(ltv) AS al, avg(credit_score) AS acs,
         avg(income) AS ai
  FROM loan_book WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT sum(n) AS rows, sum(musd) AS tm FROM r)
SELECT region, n::BIGINT AS facility_count, rate AS default_rate_pct, musd AS total_exposure_musd,
       round(CAST((100e0 * n / rows) AS DECIMAL(30,9)), 2)::DOUBLE AS portfolio_concentration_pct,
       round(CAST((100e0 * musd / nullif(tm, 0)) AS DECIMAL(30,9)), 2)::DOUBLE AS exposure_concentration_pct,
       round(CAST((al) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_ltv, round(CAST((acs) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_credit_score, round(CAST((ai) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_income_usd,
       CASE WHEN 100e0 * n / rows > 30 THEN 'breach' ELSE 'within limit' END AS concentration_flag
FROM r, t
