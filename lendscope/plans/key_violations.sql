-- Null or repeated facility keys among distinct extract lines.
WITH l AS (SELECT DISTINCT extract_file, line_no, id FROM loan_extract),
k AS (SELECT nullif(regexp_replace(id, '^\s+|\s+$', '', 'g'), '') AS id_text FROM l)
SELECT id_text, count(*)::BIGINT AS occurrences,
       CASE WHEN id_text IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation
FROM k GROUP BY id_text HAVING id_text IS NULL OR count(*) >= 2
