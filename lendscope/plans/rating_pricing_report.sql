-- Pricing per internal rating grade.
WITH g AS (
  SELECT *, CASE WHEN credit_score >= 740 THEN 'AAA-AA' WHEN credit_score >= 700 THEN 'A'
                 WHEN credit_score >= 660 THEN 'BBB' WHEN credit_score >= 620 THEN 'BB'
                 ELSE 'B and below' END AS grade
  FROM loan_book WHERE credit_score IS NOT NULL),
a AS (
  SELECT grade, count(*) AS n, 100e0 * sum(status) / count(*) AS rate, avg(rate_of_interest) AS ar,
         avg(interest_rate_spread) AS asp, avg(upfront_charges) AS af, avg(loan_amount) AS ae,
         avg(ltv) AS al
  FROM g GROUP BY grade)
SELECT grade AS internal_rating, n::BIGINT AS facility_count, round(CAST((rate) AS DECIMAL(30,9)), 2)::DOUBLE AS observed_pd_pct,
       round(CAST((ar) AS DECIMAL(30,9)), 3)::DOUBLE AS avg_interest_rate_pct, round(CAST((asp) AS DECIMAL(30,9)), 3)::DOUBLE AS avg_spread_bps_proxy,
       round(CAST((af) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_origination_fee_usd, round(CAST((ae) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_exposure_usd,
       round(CAST((al) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_ltv_pct, round(CAST((rate * 0.45e0) AS DECIMAL(30,9)), 3)::DOUBLE AS expected_loss_proxy_pct
FROM a
