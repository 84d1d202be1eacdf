-- Landed lines repeating another line in every column.
WITH t AS (SELECT count(*) AS n FROM loan_extract), d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM loan_extract))
SELECT t.n::BIGINT AS total_rows, d.n::BIGINT AS distinct_rows, (t.n - d.n)::BIGINT AS duplicate_rows FROM t, d
