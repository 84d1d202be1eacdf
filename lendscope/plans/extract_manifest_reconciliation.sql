-- Declared versus landed line counts per extract file.
WITH control AS (
  SELECT extract_file, source_system, declared_rows,
    row_number() OVER (PARTITION BY extract_file ORDER BY sent_at DESC) AS rn
  FROM extract_manifest
),
counting AS (
  SELECT extract_file, source_system, declared_rows FROM control WHERE rn = 1
),
landed AS (
  SELECT extract_file, count(DISTINCT line_no) AS landed_rows
  FROM loan_extract GROUP BY extract_file
),
files AS (
  SELECT extract_file FROM extract_manifest
  UNION
  SELECT extract_file FROM loan_extract
)
SELECT f.extract_file,
  c.source_system,
  c.declared_rows,
  coalesce(l.landed_rows, 0) AS landed_rows,
  CASE
    WHEN c.extract_file IS NULL THEN 'unlisted'
    WHEN coalesce(l.landed_rows, 0) = 0 THEN 'missing'
    WHEN coalesce(l.landed_rows, 0) < c.declared_rows THEN 'short'
    WHEN coalesce(l.landed_rows, 0) > c.declared_rows THEN 'over'
    ELSE 'ok'
  END AS reconciliation_status
FROM files f
LEFT JOIN counting c ON c.extract_file IS NOT DISTINCT FROM f.extract_file
LEFT JOIN landed l ON l.extract_file IS NOT DISTINCT FROM f.extract_file
