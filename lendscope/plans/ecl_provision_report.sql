-- Expected credit loss provision per stage.
WITH s AS (
  SELECT id, loan_amount, ltv, dtir1, credit_score, status, region, year,
         CASE WHEN status = 1 THEN 3 WHEN ltv > 90 OR dtir1 > 43 OR credit_score < 580 THEN 2 ELSE 1 END AS ifrs9_stage
  FROM loan_book WHERE ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL)
, a AS (
  SELECT ifrs9_stage AS stage, count(*) AS n, sum(loan_amount) AS e, avg(ltv) AS al,
         avg(credit_score) AS acs, avg(dtir1) AS ad,
         sum(loan_amount * CASE ifrs9_stage WHEN 1 THEN 0.05e0 * 0.45e0 WHEN 2 THEN 0.30e0 * 0.45e0 ELSE 0.65e0 END) AS prov
  FROM s GROUP BY ifrs9_stage)
SELECT stage::INTEGER AS stage,
       CASE stage WHEN 3 THEN 'lifetime (default)' WHEN 2 THEN 'lifetime (increased risk)' ELSE '12-month' END AS ecl_measurement_basis,
       n::BIGINT AS facility_count, round(CAST((100e0 * n / sum(n) OVER ()) AS DECIMAL(30,9)), 2)::DOUBLE AS portfolio_pct,
       round(CAST((e / 1e6) AS DECIMAL(30,9)), 2)::DOUBLE AS exposure_musd, round(CAST((al) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_ltv, round(CAST((acs) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_credit_score,
       round(CAST((ad) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_dtir, round(CAST((prov / 1e6) AS DECIMAL(30,9)), 3)::DOUBLE AS ecl_provision_estimate_musd
FROM a ORDER BY stage
