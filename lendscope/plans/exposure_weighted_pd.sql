-- Exposure-weighted default rate per region and year.
SELECT region, year, sum(loan_amount) AS total_exposure, sum(loan_amount * status) AS defaulted_exposure,
       sum(loan_amount * status) / nullif(sum(loan_amount), 0) AS exposure_weighted_pd
FROM loan_book GROUP BY region, year
