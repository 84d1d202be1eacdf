-- Default rate by number of stress flags triggered.
WITH q AS (SELECT quantile_cont(income, 0.25) AS p25 FROM loan_book),
f AS (
  SELECT b.*, (CASE WHEN ltv > 90 THEN 1 ELSE 0 END) + (CASE WHEN dtir1 > 43 THEN 1 ELSE 0 END)
            + (CASE WHEN credit_score < 620 THEN 1 ELSE 0 END)
            + (CASE WHEN coalesce(income, 0) < q.p25 THEN 1 ELSE 0 END) AS s
  FROM loan_book b, q
  WHERE ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL)
SELECT s::INTEGER AS stress_flags_triggered, count(*)::BIGINT AS facility_count,
       round(CAST((100e0 * sum(status) / count(*)) AS DECIMAL(30,9)), 2)::DOUBLE AS default_rate_pct,
       round(CAST((avg(loan_amount)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_exposure_usd,
       round(CAST((avg(ltv)) AS DECIMAL(30,9)), 2)::DOUBLE AS avg_ltv_pct,
       round(CAST((avg(credit_score)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_credit_score,
       round(CAST((avg(income)) AS DECIMAL(30,9)), 0)::DOUBLE AS avg_income_usd,
       CASE s WHEN 0 THEN 'approve' WHEN 1 THEN 'standard review' WHEN 2 THEN 'enhanced review'
              WHEN 3 THEN 'manual override' ELSE 'decline' END AS underwriting_recommendation
FROM f GROUP BY s ORDER BY s
