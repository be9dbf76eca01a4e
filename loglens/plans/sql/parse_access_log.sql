-- Lines matching the training grammar, as typed requests.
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
)
SELECT line_id, ip, time, method, path, status, size, referrer, user_agent
FROM p WHERE ok
