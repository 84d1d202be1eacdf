-- Yearly management dashboard.
WITH y AS (
  SELECT year, count(*) AS n, sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS d,
         avg(ltv) AS al, avg(credit_score) AS acs, avg(dtir1) AS ad, sum(loan_amount) AS e,
         avg(rate_of_interest) AS ar,
         sum(CASE WHEN ltv > 90 THEN 1 ELSE 0 END) AS hl, sum(CASE WHEN dtir1 > 43 THEN 1 ELSE 0 END) AS hd
  FROM loan_book WHERE year IS NOT NULL GROUP BY year),
r AS (SELECT *, round(CAST((100e0 * d / n) AS DECIMAL(30,9)), 2)::DOUBLE AS rate FROM y)
SELECT year::INTEGER AS reporting_year, n::BIGINT AS total_facilities, d::BIGINT AS new_defaults,
       rate AS default_rate_pct,
       round(CAST((100e0 * (rate - lag(rate) OVER (ORDER BY year))) AS DECIMAL(30,9)), 1)::DOUBLE AS pd_change_bps,
       round(CAST((al) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_portfolio_ltv, round(CAST((acs) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_credit_score, round(CAST((ad) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_dtir_pct,
       round(CAST((e / 1e6) AS DECIMAL(30,9)), 2)::DOUBLE AS total_origination_musd, round(CAST((ar) AS DECIMAL(30,9)), 3)::DOUBLE AS avg_interest_rate_pct,
       round(CAST((100e0 * hl / n) AS DECIMAL(30,9)), 2)::DOUBLE AS high_ltv_concentration_pct,
       round(CAST((100e0 * hd / n) AS DECIMAL(30,9)), 2)::DOUBLE AS high_dtir_concentration_pct,
       round(CAST((avg(rate) OVER (ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DECIMAL(30,9)), 2)::DOUBLE AS rolling_3yr_avg_pd_pct,
       (sum(n) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_facilities,
       CASE WHEN rate > 30 THEN 'high risk' WHEN rate > 20 THEN 'elevated' ELSE 'within appetite' END AS portfolio_risk_flag
FROM r ORDER BY year
