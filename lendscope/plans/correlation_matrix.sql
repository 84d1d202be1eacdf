-- Pearson correlations over complete rows.
WITH c AS (SELECT CAST(loan_amount AS DOUBLE) AS loan_amount, CAST(rate_of_interest AS DOUBLE) AS rate_of_interest, CAST(interest_rate_spread AS DOUBLE) AS interest_rate_spread, CAST(upfront_charges AS DOUBLE) AS upfront_charges, CAST(property_value AS DOUBLE) AS property_value, CAST(income AS DOUBLE) AS income, CAST(ltv AS DOUBLE) AS ltv, CAST(dtir1 AS DOUBLE) AS dtir1, CAST(credit_score AS DOUBLE) AS credit_score, CAST(status AS DOUBLE) AS status FROM loan_book WHERE loan_amount IS NOT NULL AND rate_of_interest IS NOT NULL AND interest_rate_spread IS NOT NULL AND upfront_charges IS NOT NULL AND property_value IS NOT NULL AND income IS NOT NULL AND ltv IS NOT NULL AND dtir1 IS NOT NULL AND credit_score IS NOT NULL AND status IS NOT NULL),
m AS (
SELECT 'loan_amount' AS col_a, 'loan_amount' AS col_b, CASE WHEN stddev_samp(loan_amount) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'loan_amount', 'rate_of_interest', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(loan_amount, rate_of_interest) / (stddev_samp(loan_amount) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'interest_rate_spread', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(loan_amount, interest_rate_spread) / (stddev_samp(loan_amount) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'upfront_charges', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(loan_amount, upfront_charges) / (stddev_samp(loan_amount) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'property_value', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(loan_amount, property_value) / (stddev_samp(loan_amount) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'income', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(income) > 0 THEN covar_samp(loan_amount, income) / (stddev_samp(loan_amount) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'ltv', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(loan_amount, ltv) / (stddev_samp(loan_amount) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'dtir1', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(loan_amount, dtir1) / (stddev_samp(loan_amount) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'credit_score', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(loan_amount, credit_score) / (stddev_samp(loan_amount) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'loan_amount', 'status', CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(status) > 0 THEN covar_samp(loan_amount, status) / (stddev_samp(loan_amount) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'loan_amount', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(rate_of_interest, loan_amount) / (stddev_samp(rate_of_interest) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest' AS col_a, 'rate_of_interest' AS col_b, CASE WHEN stddev_samp(rate_of_interest) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'rate_of_interest', 'interest_rate_spread', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(rate_of_interest, interest_rate_spread) / (stddev_samp(rate_of_interest) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'upfront_charges', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(rate_of_interest, upfront_charges) / (stddev_samp(rate_of_interest) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'property_value', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(rate_of_interest, property_value) / (stddev_samp(rate_of_interest) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'income', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(income) > 0 THEN covar_samp(rate_of_interest, income) / (stddev_samp(rate_of_interest) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'ltv', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(rate_of_interest, ltv) / (stddev_samp(rate_of_interest) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'dtir1', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(rate_of_interest, dtir1) / (stddev_samp(rate_of_interest) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'credit_score', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(rate_of_interest, credit_score) / (stddev_samp(rate_of_interest) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'rate_of_interest', 'status', CASE WHEN stddev_samp(rate_of_interest) > 0 AND stddev_samp(status) > 0 THEN covar_samp(rate_of_interest, status) / (stddev_samp(rate_of_interest) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'loan_amount', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(interest_rate_spread, loan_amount) / (stddev_samp(interest_rate_spread) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'rate_of_interest', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(interest_rate_spread, rate_of_interest) / (stddev_samp(interest_rate_spread) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread' AS col_a, 'interest_rate_spread' AS col_b, CASE WHEN stddev_samp(interest_rate_spread) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'interest_rate_spread', 'upfront_charges', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(interest_rate_spread, upfront_charges) / (stddev_samp(interest_rate_spread) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'property_value', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(interest_rate_spread, property_value) / (stddev_samp(interest_rate_spread) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'income', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(income) > 0 THEN covar_samp(interest_rate_spread, income) / (stddev_samp(interest_rate_spread) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'ltv', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(interest_rate_spread, ltv) / (stddev_samp(interest_rate_spread) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'dtir1', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(interest_rate_spread, dtir1) / (stddev_samp(interest_rate_spread) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'credit_score', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(interest_rate_spread, credit_score) / (stddev_samp(interest_rate_spread) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'interest_rate_spread', 'status', CASE WHEN stddev_samp(interest_rate_spread) > 0 AND stddev_samp(status) > 0 THEN covar_samp(interest_rate_spread, status) / (stddev_samp(interest_rate_spread) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'loan_amount', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(upfront_charges, loan_amount) / (stddev_samp(upfront_charges) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'rate_of_interest', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(upfront_charges, rate_of_interest) / (stddev_samp(upfront_charges) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'interest_rate_spread', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(upfront_charges, interest_rate_spread) / (stddev_samp(upfront_charges) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges' AS col_a, 'upfront_charges' AS col_b, CASE WHEN stddev_samp(upfront_charges) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'upfront_charges', 'property_value', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(upfront_charges, property_value) / (stddev_samp(upfront_charges) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'income', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(income) > 0 THEN covar_samp(upfront_charges, income) / (stddev_samp(upfront_charges) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'ltv', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(upfront_charges, ltv) / (stddev_samp(upfront_charges) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'dtir1', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(upfront_charges, dtir1) / (stddev_samp(upfront_charges) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'credit_score', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(upfront_charges, credit_score) / (stddev_samp(upfront_charges) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'upfront_charges', 'status', CASE WHEN stddev_samp(upfront_charges) > 0 AND stddev_samp(status) > 0 THEN covar_samp(upfront_charges, status) / (stddev_samp(upfront_charges) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'loan_amount', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(property_value, loan_amount) / (stddev_samp(property_value) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'rate_of_interest', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(property_value, rate_of_interest) / (stddev_samp(property_value) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'interest_rate_spread', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(property_value, interest_rate_spread) / (stddev_samp(property_value) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'upfront_charges', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(property_value, upfront_charges) / (stddev_samp(property_value) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value' AS col_a, 'property_value' AS col_b, CASE WHEN stddev_samp(property_value) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'property_value', 'income', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(income) > 0 THEN covar_samp(property_value, income) / (stddev_samp(property_value) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'ltv', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(property_value, ltv) / (stddev_samp(property_value) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'dtir1', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(property_value, dtir1) / (stddev_samp(property_value) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'credit_score', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(property_value, credit_score) / (stddev_samp(property_value) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'property_value', 'status', CASE WHEN stddev_samp(property_value) > 0 AND stddev_samp(status) > 0 THEN covar_samp(property_value, status) / (stddev_samp(property_value) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'loan_amount', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(income, loan_amount) / (stddev_samp(income) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'rate_of_interest', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(income, rate_of_interest) / (stddev_samp(income) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'interest_rate_spread', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(income, interest_rate_spread) / (stddev_samp(income) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'upfront_charges', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(income, upfront_charges) / (stddev_samp(income) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'property_value', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(income, property_value) / (stddev_samp(income) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income' AS col_a, 'income' AS col_b, CASE WHEN stddev_samp(income) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'income', 'ltv', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(income, ltv) / (stddev_samp(income) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'dtir1', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(income, dtir1) / (stddev_samp(income) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'credit_score', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(income, credit_score) / (stddev_samp(income) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'income', 'status', CASE WHEN stddev_samp(income) > 0 AND stddev_samp(status) > 0 THEN covar_samp(income, status) / (stddev_samp(income) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'loan_amount', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(ltv, loan_amount) / (stddev_samp(ltv) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'rate_of_interest', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(ltv, rate_of_interest) / (stddev_samp(ltv) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'interest_rate_spread', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(ltv, interest_rate_spread) / (stddev_samp(ltv) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'upfront_charges', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(ltv, upfront_charges) / (stddev_samp(ltv) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'property_value', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(ltv, property_value) / (stddev_samp(ltv) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'income', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(income) > 0 THEN covar_samp(ltv, income) / (stddev_samp(ltv) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv' AS col_a, 'ltv' AS col_b, CASE WHEN stddev_samp(ltv) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'ltv', 'dtir1', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(ltv, dtir1) / (stddev_samp(ltv) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'credit_score', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(ltv, credit_score) / (stddev_samp(ltv) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'ltv', 'status', CASE WHEN stddev_samp(ltv) > 0 AND stddev_samp(status) > 0 THEN covar_samp(ltv, status) / (stddev_samp(ltv) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'loan_amount', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(dtir1, loan_amount) / (stddev_samp(dtir1) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'rate_of_interest', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(dtir1, rate_of_interest) / (stddev_samp(dtir1) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'interest_rate_spread', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(dtir1, interest_rate_spread) / (stddev_samp(dtir1) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'upfront_charges', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(dtir1, upfront_charges) / (stddev_samp(dtir1) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'property_value', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(dtir1, property_value) / (stddev_samp(dtir1) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'income', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(income) > 0 THEN covar_samp(dtir1, income) / (stddev_samp(dtir1) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'ltv', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(dtir1, ltv) / (stddev_samp(dtir1) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1' AS col_a, 'dtir1' AS col_b, CASE WHEN stddev_samp(dtir1) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'dtir1', 'credit_score', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(dtir1, credit_score) / (stddev_samp(dtir1) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'dtir1', 'status', CASE WHEN stddev_samp(dtir1) > 0 AND stddev_samp(status) > 0 THEN covar_samp(dtir1, status) / (stddev_samp(dtir1) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'loan_amount', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(credit_score, loan_amount) / (stddev_samp(credit_score) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'rate_of_interest', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(credit_score, rate_of_interest) / (stddev_samp(credit_score) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'interest_rate_spread', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(credit_score, interest_rate_spread) / (stddev_samp(credit_score) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'upfront_charges', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(credit_score, upfront_charges) / (stddev_samp(credit_score) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'property_value', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(credit_score, property_value) / (stddev_samp(credit_score) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'income', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(income) > 0 THEN covar_samp(credit_score, income) / (stddev_samp(credit_score) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'ltv', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(credit_score, ltv) / (stddev_samp(credit_score) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score', 'dtir1', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(credit_score, dtir1) / (stddev_samp(credit_score) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'credit_score' AS col_a, 'credit_score' AS col_b, CASE WHEN stddev_samp(credit_score) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c
UNION ALL SELECT 'credit_score', 'status', CASE WHEN stddev_samp(credit_score) > 0 AND stddev_samp(status) > 0 THEN covar_samp(credit_score, status) / (stddev_samp(credit_score) * stddev_samp(status)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'loan_amount', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(loan_amount) > 0 THEN covar_samp(status, loan_amount) / (stddev_samp(status) * stddev_samp(loan_amount)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'rate_of_interest', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(rate_of_interest) > 0 THEN covar_samp(status, rate_of_interest) / (stddev_samp(status) * stddev_samp(rate_of_interest)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'interest_rate_spread', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(interest_rate_spread) > 0 THEN covar_samp(status, interest_rate_spread) / (stddev_samp(status) * stddev_samp(interest_rate_spread)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'upfront_charges', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(upfront_charges) > 0 THEN covar_samp(status, upfront_charges) / (stddev_samp(status) * stddev_samp(upfront_charges)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'property_value', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(property_value) > 0 THEN covar_samp(status, property_value) / (stddev_samp(status) * stddev_samp(property_value)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'income', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(income) > 0 THEN covar_samp(status, income) / (stddev_samp(status) * stddev_samp(income)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'ltv', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(ltv) > 0 THEN covar_samp(status, ltv) / (stddev_samp(status) * stddev_samp(ltv)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'dtir1', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(dtir1) > 0 THEN covar_samp(status, dtir1) / (stddev_samp(status) * stddev_samp(dtir1)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status', 'credit_score', CASE WHEN stddev_samp(status) > 0 AND stddev_samp(credit_score) > 0 THEN covar_samp(status, credit_score) / (stddev_samp(status) * stddev_samp(credit_score)) END, count(*)::BIGINT FROM c
UNION ALL SELECT 'status' AS col_a, 'status' AS col_b, CASE WHEN stddev_samp(status) > 0 THEN 1e0 END AS r, count(*)::BIGINT AS rows_used FROM c)
SELECT * FROM m
