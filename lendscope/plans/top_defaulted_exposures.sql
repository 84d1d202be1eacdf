-- The ten largest defaulted facilities.
WITH d AS (
  SELECT *, rank() OVER (ORDER BY loan_amount DESC) AS er,
         row_number() OVER (ORDER BY loan_amount DESC, id) AS rn
  FROM loan_book WHERE status = 1)
SELECT id AS facility_id, loan_amount AS exposure_usd, er::BIGINT AS exposure_rank,
       loan_purpose AS credit_purpose, status AS default_status, ltv AS ltv_pct, credit_score,
       dtir1 AS dtir_pct, income AS annual_income_usd, region AS geographic_region,
       rate_of_interest AS contractual_rate_pct, round(CAST((loan_amount * 0.45e0) AS DECIMAL(30,9)), 0)::DOUBLE AS estimated_lgd_usd
FROM d WHERE rn <= 10 ORDER BY rn
