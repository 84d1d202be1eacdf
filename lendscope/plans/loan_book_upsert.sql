-- The loan book refreshed with each facility's latest valid extract version.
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
),
versions AS (
  SELECT extract_file, line_no, extracted_at,
  TRY_CAST(id AS BIGINT) AS id,
  CASE WHEN (CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(year AS DOUBLE) END AS INTEGER) END AS year,
  CASE WHEN loan_limit <> '' THEN lower(loan_limit) END AS loan_limit,
  CASE WHEN gender <> '' THEN lower(gender) END AS gender,
  CASE WHEN approv_in_adv <> '' THEN lower(approv_in_adv) END AS approv_in_adv,
  CASE WHEN loan_type <> '' THEN lower(loan_type) END AS loan_type,
  CASE WHEN loan_purpose <> '' THEN lower(loan_purpose) END AS loan_purpose,
  CASE WHEN credit_worthiness <> '' THEN lower(credit_worthiness) END AS credit_worthiness,
  CASE WHEN open_credit <> '' THEN lower(open_credit) END AS open_credit,
  CASE WHEN business_or_commercial <> '' THEN lower(business_or_commercial) END AS business_or_commercial,
  CASE WHEN regexp_full_match(loan_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(loan_amount AS DOUBLE) END AS loan_amount,
  CASE WHEN regexp_full_match(rate_of_interest, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(rate_of_interest AS DOUBLE) END AS rate_of_interest,
  CASE WHEN regexp_full_match(interest_rate_spread, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(interest_rate_spread AS DOUBLE) END AS interest_rate_spread,
  CASE WHEN regexp_full_match(upfront_charges, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(upfront_charges AS DOUBLE) END AS upfront_charges,
  CASE WHEN (CASE WHEN regexp_full_match(term, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(term AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(term, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(term AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(term, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(term AS DOUBLE) END AS INTEGER) END AS term,
  CASE WHEN neg_ammortization <> '' THEN lower(neg_ammortization) END AS neg_ammortization,
  CASE WHEN interest_only <> '' THEN lower(interest_only) END AS interest_only,
  CASE WHEN lump_sum_payment <> '' THEN lower(lump_sum_payment) END AS lump_sum_payment,
  CASE WHEN regexp_full_match(property_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(property_value AS DOUBLE) END AS property_value,
  CASE WHEN construction_type <> '' THEN lower(construction_type) END AS construction_type,
  CASE WHEN occupancy_type <> '' THEN lower(occupancy_type) END AS occupancy_type,
  CASE WHEN secured_by <> '' THEN lower(secured_by) END AS secured_by,
  CASE WHEN total_units <> '' THEN upper(total_units) END AS total_units,
  CASE WHEN regexp_full_match(income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(income AS DOUBLE) END AS income,
  CASE WHEN credit_type <> '' THEN lower(credit_type) END AS credit_type,
  CASE WHEN (CASE WHEN regexp_full_match(credit_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(credit_score AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(credit_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(credit_score AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(credit_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(credit_score AS DOUBLE) END AS INTEGER) END AS credit_score,
  CASE WHEN co_applicant_credit_type <> '' THEN lower(co_applicant_credit_type) END AS co_applicant_credit_type,
  CASE WHEN age <> '' THEN lower(age) END AS age,
  CASE WHEN submission_of_application <> '' THEN lower(submission_of_application) END AS submission_of_application,
  CASE WHEN regexp_full_match(ltv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ltv AS DOUBLE) END AS ltv,
  CASE WHEN region <> '' THEN lower(region) END AS region,
  CASE WHEN security_type <> '' THEN lower(security_type) END AS security_type,
  CASE WHEN (CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(status AS DOUBLE) END AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(dtir1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(dtir1 AS DOUBLE) END AS dtir1
  FROM classified
  WHERE reason IS NULL
),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY extracted_at DESC, extract_file DESC, line_no DESC) = 1
)
SELECT
  coalesce(n.id, b.id) AS id,
  CASE WHEN n.id IS NOT NULL THEN n.year ELSE b.year END AS year,
  CASE WHEN n.id IS NOT NULL THEN n.loan_limit ELSE b.loan_limit END AS loan_limit,
  CASE WHEN n.id IS NOT NULL THEN n.gender ELSE b.gender END AS gender,
  CASE WHEN n.id IS NOT NULL THEN n.approv_in_adv ELSE b.approv_in_adv END AS approv_in_adv,
  CASE WHEN n.id IS NOT NULL THEN n.loan_type ELSE b.loan_type END AS loan_type,
  CASE WHEN n.id IS NOT NULL THEN n.loan_purpose ELSE b.loan_purpose END AS loan_purpose,
  CASE WHEN n.id IS NOT NULL THEN n.credit_worthiness ELSE b.credit_worthiness END AS credit_worthiness,
  CASE WHEN n.id IS NOT NULL THEN n.open_credit ELSE b.open_credit END AS open_credit,
  CASE WHEN n.id IS NOT NULL THEN n.business_or_commercial ELSE b.business_or_commercial END AS business_or_commercial,
  CASE WHEN n.id IS NOT NULL THEN n.loan_amount ELSE b.loan_amount END AS loan_amount,
  CASE WHEN n.id IS NOT NULL THEN n.rate_of_interest ELSE b.rate_of_interest END AS rate_of_interest,
  CASE WHEN n.id IS NOT NULL THEN n.interest_rate_spread ELSE b.interest_rate_spread END AS interest_rate_spread,
  CASE WHEN n.id IS NOT NULL THEN n.upfront_charges ELSE b.upfront_charges END AS upfront_charges,
  CASE WHEN n.id IS NOT NULL THEN n.term ELSE b.term END AS term,
  CASE WHEN n.id IS NOT NULL THEN n.neg_ammortization ELSE b.neg_ammortization END AS neg_ammortization,
  CASE WHEN n.id IS NOT NULL THEN n.interest_only ELSE b.interest_only END AS interest_only,
  CASE WHEN n.id IS NOT NULL THEN n.lump_sum_payment ELSE b.lump_sum_payment END AS lump_sum_payment,
  CASE WHEN n.id IS NOT NULL THEN n.property_value ELSE b.property_value END AS property_value,
  CASE WHEN n.id IS NOT NULL THEN n.construction_type ELSE b.construction_type END AS construction_type,
  CASE WHEN n.id IS NOT NULL THEN n.occupancy_type ELSE b.occupancy_type END AS occupancy_type,
  CASE WHEN n.id IS NOT NULL THEN n.secured_by ELSE b.secured_by END AS secured_by,
  CASE WHEN n.id IS NOT NULL THEN n.total_units ELSE b.total_units END AS total_units,
  CASE WHEN n.id IS NOT NULL THEN n.income ELSE b.income END AS income,
  CASE WHEN n.id IS NOT NULL THEN n.credit_type ELSE b.credit_type END AS credit_type,
  CASE WHEN n.id IS NOT NULL THEN n.credit_score ELSE b.credit_score END AS credit_score,
  CASE WHEN n.id IS NOT NULL THEN n.co_applicant_credit_type ELSE b.co_applicant_credit_type END AS co_applicant_credit_type,
  CASE WHEN n.id IS NOT NULL THEN n.age ELSE b.age END AS age,
  CASE WHEN n.id IS NOT NULL THEN n.submission_of_application ELSE b.submission_of_application END AS submission_of_application,
  CASE WHEN n.id IS NOT NULL THEN n.ltv ELSE b.ltv END AS ltv,
  CASE WHEN n.id IS NOT NULL THEN n.region ELSE b.region END AS region,
  CASE WHEN n.id IS NOT NULL THEN n.security_type ELSE b.security_type END AS security_type,
  CASE WHEN n.id IS NOT NULL THEN n.status ELSE b.status END AS status,
  CASE WHEN n.id IS NOT NULL THEN n.dtir1 ELSE b.dtir1 END AS dtir1,
  CASE WHEN n.id IS NOT NULL THEN n.extracted_at ELSE b.updated_at END AS updated_at
FROM loan_book b
FULL OUTER JOIN latest n ON b.id = n.id
