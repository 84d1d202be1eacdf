-- One risk row per facility.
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
, t AS (
  SELECT DISTINCT id, predicted_pd FROM pd_scores WHERE model = 'boost_primary')
SELECT s.id, composite_risk_score::INTEGER AS composite_risk_score,
       CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score >= 740 THEN 'AAA-AA' WHEN credit_score >= 700 THEN 'A'
            WHEN credit_score >= 660 THEN 'BBB' WHEN credit_score >= 620 THEN 'BB' ELSE 'B and below' END AS internal_rating,
       (CASE WHEN ltv IS NULL OR dtir1 IS NULL OR credit_score IS NULL THEN NULL WHEN status = 1 THEN 3
            WHEN ltv > 90 OR dtir1 > 43 OR credit_score < 580 THEN 2 ELSE 1 END)::INTEGER AS ifrs9_stage,
       CASE WHEN ltv > 90 THEN 'high risk' ELSE 'within limit' END AS ltv_flag,
       t.predicted_pd,
       (CASE WHEN t.predicted_pd > 0 AND t.predicted_pd <= 0.10 THEN 1 WHEN t.predicted_pd > 0.10 AND t.predicted_pd <= 0.25 THEN 2
            WHEN t.predicted_pd > 0.25 AND t.predicted_pd <= 0.50 THEN 3 WHEN t.predicted_pd > 0.50 AND t.predicted_pd <= 1 THEN 4 END)::INTEGER AS tier_no
FROM s LEFT JOIN t ON s.id = t.id
