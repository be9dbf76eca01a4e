-- Top 1023 values per categorical field of usable requests.
WITH t AS (
  SELECT line_id, source, value, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS line FROM log_lines
), m AS (
  SELECT *, regexp_matches(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"') AS ok FROM t
), p AS (
  SELECT line_id, source, value, ok,
    regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 1) AS ip,
    try_strptime(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 2), '%d/%b/%Y:%H:%M:%S %z') AS time,
    regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 3) AS method,
    regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 4) AS path,
    TRY_CAST(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 5) AS INTEGER) AS status,
    CASE WHEN regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) = '-' THEN NULL
         ELSE TRY_CAST(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) AS BIGINT) END AS size,
    regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 7) AS referrer,
    regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 8) AS user_agent
  FROM m
), r AS (SELECT * FROM p WHERE ok AND time IS NOT NULL),
v AS (
  SELECT 'ip' AS field, ip AS value FROM r UNION ALL
  SELECT 'method', method FROM r UNION ALL
  SELECT 'path', path FROM r UNION ALL
  SELECT 'referrer', referrer FROM r UNION ALL
  SELECT 'user_agent', user_agent FROM r
), c AS (SELECT field, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY field, value),
k AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) AS rn FROM c)
SELECT field, value, rows, CAST(rn - 1 AS DOUBLE) AS "index" FROM k WHERE rn <= 1023
