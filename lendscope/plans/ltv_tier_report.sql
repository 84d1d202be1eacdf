-- Risk profile per LTV tier over facilities with a known LTV.
WITH t AS (
  SELECT *, CASE WHEN ltv <= 60 THEN 1 WHEN ltv <= 70 THEN 2 WHEN ltv <= 80 THEN 3
                 WHEN ltv <= 90 THEN 4 WHEN ltv <= 100 THEN 5 ELSE 6 END AS tier_no
  FROM loan_book WHERE ltv IS NOT NULL)
SELECT tier_no::INTEGER AS tier_no,
       (['LTV <=60%', 'LTV 60-70%', 'LTV 70-80%', 'LTV 80-90%', 'LTV 90-100%', 'LTV >100%'])[tier_no] AS ltv_risk_tier,
       count(*)::BIGINT AS facility_count,
       round(CAST((100e0 * sum(status) / count(*)) AS DECIMAL(30,9)), 2)::DOUBLE AS default_rate_pct,
       round(CAST((avg(loan_amount)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_exposure_usd,
       round(CAST((sum(loan_amount)) AS DECIMAL(30,9)), 0)::DOUBLE AS total_exposure_usd,
       round(CAST((avg(credit_score)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_credit_score,
       round(CAST((avg(income)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_borrower_income
FROM t GROUP BY tier_no ORDER BY tier_no
