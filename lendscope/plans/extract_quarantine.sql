-- Distinct invalid extract lines with the first validity rule each breaks.
WITH lines AS (
  SELECT DISTINCT * FROM loan_extract
),
trimmed AS (
  SELECT extract_file, line_no, extracted_at, id AS raw_id,
    trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS id,
    trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS year,
    trim(loan_limit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS loan_limit,
    trim(gender, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS gender,
    trim(approv_in_adv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS approv_in_adv,
    trim(loan_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS loan_type,
    trim(loan_purpose, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS loan_purpose,
    trim(credit_worthiness, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS credit_worthiness,
    trim(open_credit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS open_credit,
    trim(business_or_commercial, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS business_or_commercial,
    trim(loan_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS loan_amount,
    trim(rate_of_interest, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS rate_of_interest,
    trim(interest_rate_spread, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS interest_rate_spread,
    trim(upfront_charges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS upfront_charges,
    trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS term,
    trim(neg_ammortization, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS neg_ammortization,
    trim(interest_only, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS interest_only,
    trim(lump_sum_payment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS lump_sum_payment,
    trim(property_value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS property_value,
    trim(construction_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS construction_type,
    trim(occupancy_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS occupancy_type,
    trim(secured_by, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS secured_by,
    trim(total_units, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS total_units,
    trim(income, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS income,
    trim(credit_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS credit_type,
    trim(credit_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS credit_score,
    trim(co_applicant_credit_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS co_applicant_credit_type,
    trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS age,
    trim(submission_of_application, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS submission_of_application,
    trim(ltv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS ltv,
    trim(region, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS region,
    trim(security_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS security_type,
    trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS status,
    trim(dtir1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS dtir1
  FROM lines
),
classified AS (
  SELECT *,
    CASE
      WHEN id IS NULL OR id = '' THEN 'missing_id'
      WHEN NOT regexp_full_match(id, '[+-]?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL THEN 'bad_id'
      WHEN (CASE WHEN (CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END AS INTEGER) END) IS NULL THEN 'bad_year'
      WHEN coalesce((CASE WHEN (CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END AS INTEGER) END) NOT IN (0, 1), true) THEN 'bad_status'
      WHEN coalesce((CASE WHEN regexp_full_match(loan_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(loan_amount AS DOUBLE) END) <= 0, true) THEN 'bad_amount'
      WHEN coalesce(length(loan_limit) > 50, false)
      OR coalesce(length(gender) > 50, false)
      OR coalesce(length(approv_in_adv) > 50, false)
      OR coalesce(length(loan_type) > 50, false)
      OR coalesce(length(loan_purpose) > 50, false)
      OR coalesce(length(credit_worthiness) > 50, false)
      OR coalesce(length(open_credit) > 50, false)
      OR coalesce(length(business_or_commercial) > 50, false)
      OR coalesce(length(neg_ammortization) > 50, false)
      OR coalesce(length(interest_only) > 50, false)
      OR coalesce(length(lump_sum_payment) > 50, false)
      OR coalesce(length(construction_type) > 50, false)
      OR coalesce(length(occupancy_type) > 50, false)
      OR coalesce(length(secured_by) > 50, false)
      OR coalesce(length(total_units) > 50, false)
      OR coalesce(length(credit_type) > 50, false)
      OR coalesce(length(co_applicant_credit_type) > 50, false)
      OR coalesce(length(age) > 50, false)
      OR coalesce(length(submission_of_application) > 50, false)
      OR coalesce(length(region) > 50, false)
      OR coalesce(length(security_type) > 50, false) THEN 'broken_line'
    END AS reason
  FROM trimmed
)
SELECT extract_file, line_no, extracted_at, raw_id, reason
FROM classified
WHERE reason IS NOT NULL
