-- Render at +0330, then parse back with the training grammar.
WITH t AS (
  SELECT ip || ' - - [' || strftime(timezone('UTC', time) + INTERVAL 210 MINUTE, '%d/%b/%Y:%H:%M:%S') || ' +0330] "' ||
    method || ' ' || path || ' HTTP/1.1" ' || CAST(status AS VARCHAR) || ' ' ||
    coalesce(CAST(size AS VARCHAR), '-') || ' "' || referrer || '" "' || user_agent || '"' AS rendered
  FROM labelled_requests
), u AS (
  SELECT trim(rendered, ' ' || chr(9) || chr(13) || chr(10)) AS line FROM t
)
SELECT
  regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 1) AS ip,
  try_strptime(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 2), '%d/%b/%Y:%H:%M:%S %z') AS time,
  regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 3) AS method,
  regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 4) AS path,
  TRY_CAST(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 5) AS INTEGER) AS status,
  CASE WHEN regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) = '-' THEN NULL
       ELSE TRY_CAST(regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) AS BIGINT) END AS size,
  regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 7) AS referrer,
  regexp_extract(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 8) AS user_agent
FROM u WHERE regexp_matches(line, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
