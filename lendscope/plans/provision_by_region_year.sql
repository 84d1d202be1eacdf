-- ECL provision per region and year.
WITH s AS (
  SELECT *, CASE WHEN status = 1 THEN 3 WHEN ltv > 90 OR dtir1 > 43 OR credit_score < 580 THEN 2 ELSE 1 END AS st
  FROM loan_book WHERE ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL)
SELECT region, year, count(*)::BIGINT AS staged_facilities, sum(loan_amount) AS exposure,
       sum(loan_amount * CASE st WHEN 1 THEN 0.05e0 * 0.45e0 WHEN 2 THEN 0.30e0 * 0.45e0 ELSE 0.65e0 END) AS provision_usd,
       100e0 * sum(CASE WHEN st = 3 THEN 1 ELSE 0 END) / count(*) AS stage3_share_pct
FROM s GROUP BY region, year
