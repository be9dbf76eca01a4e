-- The eight-value feature vector of every labelled request.
WITH v AS (
  SELECT 'ip' AS field, ip AS value FROM labelled_requests UNION ALL
  SELECT 'method', method FROM labelled_requests UNION ALL
  SELECT 'path', path FROM labelled_requests UNION ALL
  SELECT 'referrer', referrer FROM labelled_requests UNION ALL
  SELECT 'user_agent', user_agent FROM labelled_requests
), c AS (SELECT field, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY field, value),
ix AS (SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM c),
sz AS (SELECT field, CAST(count(*) AS DOUBLE) AS n FROM c GROUP BY field)
SELECT r.*, list_value(CAST(r.status AS DOUBLE), CAST(coalesce(r.size, 0) AS DOUBLE), CAST(floor(epoch(r.time)) AS DOUBLE),
    coalesce((SELECT idx FROM ix WHERE field = 'ip' AND value = r.ip), (SELECT n FROM sz WHERE field = 'ip'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'method' AND value = r.method), (SELECT n FROM sz WHERE field = 'method'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'path' AND value = r.path), (SELECT n FROM sz WHERE field = 'path'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'referrer' AND value = r.referrer), (SELECT n FROM sz WHERE field = 'referrer'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'user_agent' AND value = r.user_agent), (SELECT n FROM sz WHERE field = 'user_agent'), 0)) AS features
FROM labelled_requests r
