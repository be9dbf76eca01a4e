-- Frequency index of each categorical field (most frequent first, ties by value).
WITH v AS (
  SELECT 'ip' AS field, ip AS value FROM labelled_requests UNION ALL
  SELECT 'method', method FROM labelled_requests UNION ALL
  SELECT 'path', path FROM labelled_requests UNION ALL
  SELECT 'referrer', referrer FROM labelled_requests UNION ALL
  SELECT 'user_agent', user_agent FROM labelled_requests
), c AS (SELECT field, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, rows,
  CAST(row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1 AS DOUBLE) AS "index"
FROM c
