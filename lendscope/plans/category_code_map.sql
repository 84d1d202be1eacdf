-- Sorted integer codes per text column value.
WITH v AS (
SELECT 'loan_limit' AS column_name, coalesce(loan_limit, 'nan') AS value FROM loan_book
UNION ALL SELECT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM loan_book
UNION ALL SELECT 'approv_in_adv' AS column_name, coalesce(approv_in_adv, 'nan') AS value FROM loan_book
UNION ALL SELECT 'loan_type' AS column_name, coalesce(loan_type, 'nan') AS value FROM loan_book
UNION ALL SELECT 'loan_purpose' AS column_name, coalesce(loan_purpose, 'nan') AS value FROM loan_book
UNION ALL SELECT 'credit_worthiness' AS column_name, coalesce(credit_worthiness, 'nan') AS value FROM loan_book
UNION ALL SELECT 'open_credit' AS column_name, coalesce(open_credit, 'nan') AS value FROM loan_book
UNION ALL SELECT 'business_or_commercial' AS column_name, coalesce(business_or_commercial, 'nan') AS value FROM loan_book
UNION ALL SELECT 'neg_ammortization' AS column_name, coalesce(neg_ammortization, 'nan') AS value FROM loan_book
UNION ALL SELECT 'interest_only' AS column_name, coalesce(interest_only, 'nan') AS value FROM loan_book
UNION ALL SELECT 'lump_sum_payment' AS column_name, coalesce(lump_sum_payment, 'nan') AS value FROM loan_book
UNION ALL SELECT 'construction_type' AS column_name, coalesce(construction_type, 'nan') AS value FROM loan_book
UNION ALL SELECT 'occupancy_type' AS column_name, coalesce(occupancy_type, 'nan') AS value FROM loan_book
UNION ALL SELECT 'secured_by' AS column_name, coalesce(secured_by, 'nan') AS value FROM loan_book
UNION ALL SELECT 'total_units' AS column_name, coalesce(total_units, 'nan') AS value FROM loan_book
UNION ALL SELECT 'credit_type' AS column_name, coalesce(credit_type, 'nan') AS value FROM loan_book
UNION ALL SELECT 'co_applicant_credit_type' AS column_name, coalesce(co_applicant_credit_type, 'nan') AS value FROM loan_book
UNION ALL SELECT 'age' AS column_name, coalesce(age, 'nan') AS value FROM loan_book
UNION ALL SELECT 'submission_of_application' AS column_name, coalesce(submission_of_application, 'nan') AS value FROM loan_book
UNION ALL SELECT 'region' AS column_name, coalesce(region, 'nan') AS value FROM loan_book
UNION ALL SELECT 'security_type' AS column_name, coalesce(security_type, 'nan') AS value FROM loan_book),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C) - 1)::INTEGER AS code,
       n::BIGINT AS facilities
FROM c
