-- Default rate as a fraction per region and year.
SELECT region, year, count(*)::BIGINT AS facilities, sum(CASE WHEN status = 1 THEN 1 ELSE 0 END)::BIGINT AS defaults,
       sum(CASE WHEN status = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS default_rate
FROM loan_book GROUP BY region, year
