-- Count and default rate per composite score and region.
WITH q AS (SELECT quantile_cont(income, 0.25) AS p25, quantile_cont(rate_of_interest, 0.75) AS p75 FROM loan_book),
f AS (
  SELECT l.*, CASE WHEN income = 0 THEN NULL ELSE loan_amount / income END AS loan_to_income_ratio,
         CASE WHEN TRY_CAST(total_units AS DOUBLE) = 0 THEN NULL ELSE income / TRY_CAST(total_units AS DOUBLE) END AS income_per_unit,
         CASE WHEN loan_amount = 0 THEN NULL ELSE upfront_charges / loan_amount END AS upfront_to_loan,
         CASE WHEN income = 0 THEN NULL ELSE property_value / income END AS property_to_income,
         CASE WHEN ltv > 90 THEN 1 ELSE 0 END AS flag_high_ltv,
         CASE WHEN dtir1 > 43 THEN 1 ELSE 0 END AS flag_high_dtir,
         CASE WHEN credit_score < 620 THEN 1 ELSE 0 END AS flag_low_score,
         CASE WHEN income < q.p25 THEN 1 ELSE 0 END AS flag_low_income,
         CASE WHEN rate_of_interest > q.p75 THEN 1 ELSE 0 END AS flag_high_rate
  FROM loan_book l, q),
s AS (SELECT *, (flag_high_ltv + flag_high_dtir + flag_low_score + flag_low_income + flag_high_rate) AS composite_risk_score FROM f)
SELECT composite_risk_score::INTEGER AS composite_risk_score, region, count(*)::BIGINT AS facilities,
       100e0 * sum(status) / count(*) AS default_rate_pct
FROM s GROUP BY 1, 2
