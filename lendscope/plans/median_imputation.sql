-- Numeric loan columns with nulls filled by the column median.
WITH m AS (SELECT quantile_cont(year, 0.5) AS m_year, quantile_cont(loan_amount, 0.5) AS m_loan_amount, quantile_cont(rate_of_interest, 0.5) AS m_rate_of_interest, quantile_cont(interest_rate_spread, 0.5) AS m_interest_rate_spread, quantile_cont(upfront_charges, 0.5) AS m_upfront_charges, quantile_cont(term, 0.5) AS m_term, quantile_cont(property_value, 0.5) AS m_property_value, quantile_cont(income, 0.5) AS m_income, quantile_cont(credit_score, 0.5) AS m_credit_score, quantile_cont(ltv, 0.5) AS m_ltv, quantile_cont(dtir1, 0.5) AS m_dtir1 FROM loan_book)
SELECT id, coalesce(CAST(year AS DOUBLE), m_year) AS year, coalesce(CAST(loan_amount AS DOUBLE), m_loan_amount) AS loan_amount, coalesce(CAST(rate_of_interest AS DOUBLE), m_rate_of_interest) AS rate_of_interest, coalesce(CAST(interest_rate_spread AS DOUBLE), m_interest_rate_spread) AS interest_rate_spread, coalesce(CAST(upfront_charges AS DOUBLE), m_upfront_charges) AS upfront_charges, coalesce(CAST(term AS DOUBLE), m_term) AS term, coalesce(CAST(property_value AS DOUBLE), m_property_value) AS property_value, coalesce(CAST(income AS DOUBLE), m_income) AS income, coalesce(CAST(credit_score AS DOUBLE), m_credit_score) AS credit_score, coalesce(CAST(ltv AS DOUBLE), m_ltv) AS ltv, coalesce(CAST(dtir1 AS DOUBLE), m_dtir1) AS dtir1 FROM loan_book, m
