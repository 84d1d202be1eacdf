-- Debt-to-income density histogram per status.
WITH r AS (SELECT status, CAST(dtir1 AS DOUBLE) AS x FROM loan_book WHERE dtir1 IS NOT NULL),
st AS (
  SELECT status, count(*) AS class_rows, avg(x) AS class_mean,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
  FROM r GROUP BY status),
w AS (SELECT *, (b - a) / 40e0 AS w FROM st),
c AS (
  SELECT r.status, least(CAST(floor((x - a) / w) AS INTEGER) + 1, 40) AS bin, count(*) AS n
  FROM r JOIN w ON r.status = w.status GROUP BY 1, 2),
g AS (SELECT w.*, unnest(range(1, 41)) AS bin FROM w)
SELECT g.status, g.bin::INTEGER AS bin, a + (g.bin - 1) * w AS bin_start, a + g.bin * w AS bin_end,
       coalesce(n, 0)::BIGINT AS count, coalesce(n, 0) / (class_rows * w) AS density,
       class_rows::BIGINT AS class_rows, class_mean
FROM g LEFT JOIN c ON g.status = c.status AND g.bin = c.bin ORDER BY 1, 2
