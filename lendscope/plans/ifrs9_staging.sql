-- IFRS 9 stage per complete facility.
WITH s AS (
  SELECT id, loan_amount, ltv, dtir1, credit_score, status, region, year,
         CASE WHEN status = 1 THEN 3 WHEN ltv > 90 OR dtir1 > 43 OR credit_score < 580 THEN 2 ELSE 1 END AS ifrs9_stage
  FROM loan_book WHERE ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL)
SELECT id, loan_amount, ltv, dtir1, credit_score, status, ifrs9_stage::INTEGER AS ifrs9_stage,
       CASE ifrs9_stage WHEN 3 THEN 'lifetime (default)' WHEN 2 THEN 'lifetime (increased risk)' ELSE '12-month' END AS ecl_measurement_basis
FROM s
