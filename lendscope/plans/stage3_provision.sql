-- Stage 3 provision per region.
WITH s AS (
  SELECT *, CASE WHEN status = 1 THEN 3 WHEN ltv > 90 OR dtir1 > 43 OR credit_score < 580 THEN 2 ELSE 1 END AS st
  FROM loan_book WHERE ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL)
SELECT region, sum(CASE WHEN st = 3 THEN 1 ELSE 0 END)::BIGINT AS stage3_facilities,
       coalesce(sum(CASE WHEN st = 3 THEN loan_amount END), 0e0) AS stage3_exposure,
       coalesce(sum(CASE WHEN st = 3 THEN loan_amount END), 0e0) * 0.65e0 AS stage3_provision_usd
FROM s GROUP BY region
