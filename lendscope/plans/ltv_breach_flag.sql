-- LTV limit breach label per facility.
SELECT id, ltv, CASE WHEN ltv > 90 THEN 'high risk' ELSE 'within limit' END AS ltv_flag FROM loan_book
