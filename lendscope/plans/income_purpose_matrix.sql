-- Default rate and relative risk per income segment and purpose.
WITH b AS (SELECT 100e0 * sum(status) / count(*) AS base FROM loan_book),
s AS (
  SELECT *, CASE WHEN income <= 30000 THEN 1 WHEN income <= 60000 THEN 2 WHEN income <= 100000 THEN 3
                 WHEN income <= 150000 THEN 4 ELSE 5 END AS seg
  FROM loan_book WHERE income IS NOT NULL),
c AS (
  SELECT seg, loan_purpose, count(*) AS n, 100e0 * sum(status) / count(*) AS rate,
         avg(loan_amount) AS ae, avg(ltv) AS al, avg(dtir1) AS ad
  FROM s GROUP BY seg, loan_purpose HAVING count(*) >= 50)
SELECT (['Low (<=30K)', 'Lower-Mid (30-60K)', 'Mid (60-100K)', 'Upper-Mid (100-150K)', 'High (>150K)'])[seg] AS income_segment,
       loan_purpose AS credit_utilization_purpose, n::BIGINT AS facility_count,
       round(CAST((rate) AS DECIMAL(30,9)), 2)::DOUBLE AS default_rate_pct, round(CAST((ae) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_exposure_usd,
       round(CAST((al) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_ltv, round(CAST((ad) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_dtir_pct,
       round(CAST((100e0 * (rate - base) / nullif(base, 0)) AS DECIMAL(30,9)), 1)::DOUBLE AS relative_risk_vs_portfolio_pct
FROM c, b
