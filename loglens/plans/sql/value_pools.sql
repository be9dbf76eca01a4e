-- Distinct values of each request field.
SELECT DISTINCT field, value FROM (
  SELECT 'ip' AS field, ip AS value FROM labelled_requests UNION ALL
  SELECT 'method', method FROM labelled_requests UNION ALL
  SELECT 'path', path FROM labelled_requests UNION ALL
  SELECT 'status', CAST(status AS VARCHAR) FROM labelled_requests UNION ALL
  SELECT 'referrer', referrer FROM labelled_requests UNION ALL
  SELECT 'user_agent', user_agent FROM labelled_requests
) WHERE value IS NOT NULL
