-- Headline portfolio figures over every facility.
WITH a AS (
  SELECT count(*) AS n,
         sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN status = 0 THEN 1 ELSE 0 END) AS p,
         sum(loan_amount) AS e,
         sum(CASE WHEN status = 1 THEN loan_amount END) AS de
  FROM loan_book)
SELECT n::BIGINT AS total_facilities, coalesce(d, 0)::BIGINT AS total_defaults,
       coalesce(p, 0)::BIGINT AS performing_facilities,
       round(CAST((100e0 * d / nullif(n, 0)) AS DECIMAL(30,9)), 2)::DOUBLE AS portfolio_default_rate_pct,
       round(CAST((e) AS DECIMAL(30,9)), 0)::DOUBLE AS total_exposure_usd,
       round(CAST((de) AS DECIMAL(30,9)), 0)::DOUBLE AS defaulted_exposure_usd,
       round(CAST((100e0 * de / nullif(e, 0)) AS DECIMAL(30,9)), 2)::DOUBLE AS exposure_weighted_default_rate_pct
FROM a
