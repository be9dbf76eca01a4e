-- Features of wire requests from indexes fitted on the labelled log.
WITH d AS (
  SELECT topic, "partition", "offset", "timestamp",
    decode("key") AS k,
    decode("value") AS v
  FROM wire_messages
), j AS (
  SELECT * EXCLUDE (v), ok, CASE WHEN ok THEN v ELSE '{}' END AS v
  FROM (SELECT *, (coalesce(json_valid(v), false) AND left(ltrim(v, ' ' || chr(9) || chr(10) || chr(13)), 1) = '{') AS ok FROM d)
), e AS (
  SELECT topic, "partition", "offset", k AS event_key, "timestamp" AS event_timestamp,
    CASE WHEN ok THEN json_extract_string(v, '$.ip_address') END AS ip_address,
    CASE WHEN ok THEN json_extract_string(v, '$.date_time') END AS date_time,
    CASE WHEN ok THEN json_extract_string(v, '$.request_type') END AS request_type,
    CASE WHEN ok THEN json_extract_string(v, '$.request_arg') END AS request_arg,
    CASE WHEN ok THEN json_extract_string(v, '$.status_code') END AS status_code,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.response_size') AS BIGINT) END AS response_size,
    CASE WHEN ok THEN json_extract_string(v, '$.referrer') END AS referrer,
    CASE WHEN ok THEN json_extract_string(v, '$.user_agent') END AS user_agent
  FROM j
), et AS (
  SELECT *, try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AS event_time FROM e
), ms AS (
  SELECT topic, "partition", "offset", event_key, ip_address AS ip, event_time AS time, request_type AS method,
    regexp_replace(request_arg, ' HTTP/[^ ]*$', '') AS path, status_code AS status_text,
    response_size AS size, referrer, user_agent
  FROM et WHERE event_time IS NOT NULL
),
v AS (
  SELECT 'ip' AS field, ip AS value FROM labelled_requests UNION ALL
  SELECT 'method', method FROM labelled_requests UNION ALL
  SELECT 'path', path FROM labelled_requests UNION ALL
  SELECT 'referrer', referrer FROM labelled_requests UNION ALL
  SELECT 'user_agent', user_agent FROM labelled_requests
), c AS (SELECT field, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY field, value),
ix AS (SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM c),
sz AS (SELECT field, CAST(count(*) AS DOUBLE) AS n FROM c GROUP BY field), r AS (
  SELECT topic, "partition", "offset", ip, time, method, path,
    coalesce(TRY_CAST(status_text AS INTEGER), 0) AS status, coalesce(size, 0) AS size,
    referrer, user_agent FROM ms
)
SELECT r.topic, r."partition", r."offset", list_value(CAST(r.status AS DOUBLE), CAST(coalesce(r.size, 0) AS DOUBLE), CAST(floor(epoch(r.time)) AS DOUBLE),
    coalesce((SELECT idx FROM ix WHERE field = 'ip' AND value = r.ip), (SELECT n FROM sz WHERE field = 'ip'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'method' AND value = r.method), (SELECT n FROM sz WHERE field = 'method'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'path' AND value = r.path), (SELECT n FROM sz WHERE field = 'path'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'referrer' AND value = r.referrer), (SELECT n FROM sz WHERE field = 'referrer'), 0),
    coalesce((SELECT idx FROM ix WHERE field = 'user_agent' AND value = r.user_agent), (SELECT n FROM sz WHERE field = 'user_agent'), 0)) AS features
FROM r
