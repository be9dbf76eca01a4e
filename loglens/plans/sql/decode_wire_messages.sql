-- Stored messages decoded into keyed flat rows; invalid JSON gives null fields.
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
)
SELECT topic, "partition", "offset", event_key, event_timestamp, ip_address, date_time, request_type,
  request_arg, status_code, response_size, referrer, user_agent
FROM e
