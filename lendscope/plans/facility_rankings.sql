-- Portfolio-wide ranks per facility.
WITH c AS (
  SELECT id, loan_amount, credit_score, ltv, dtir1, income, status FROM loan_book
  WHERE credit_score IS NOT NULL AND ltv IS NOT NULL AND income IS NOT NULL),
k AS (
  SELECT *, rank() OVER (ORDER BY credit_score) AS sr, count(*) OVER () AS n,
         ntile(10) OVER (ORDER BY ltv DESC, id) AS dec, ntile(5) OVER (ORDER BY income, id) AS qn,
         rank() OVER (ORDER BY loan_amount DESC) AS er
  FROM c),
fr AS (
  SELECT id, loan_amount, credit_score, ltv, dtir1, income, status,
         round(CAST((CASE WHEN n <= 1 THEN 0e0 ELSE ((sr - 1)::DOUBLE / (n - 1)) * 100e0 END) AS DECIMAL(30,9)), 2)::DOUBLE AS credit_score_percentile,
         dec::INTEGER AS ltv_risk_decile, qn::INTEGER AS income_quintile, er::BIGINT AS exposure_rank
  FROM k)
SELECT * FROM fr
