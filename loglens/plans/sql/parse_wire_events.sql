-- Lines matching the wire grammar, as the eight wire fields.
WITH t AS (SELECT line_id, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS line FROM log_lines)
SELECT line_id,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 1) AS ip_address,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 2) AS date_time,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 3) AS request_type,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 4) AS request_arg,
  CAST(regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 5) AS INTEGER) AS status_code,
  CASE WHEN regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) = '-' THEN NULL
       ELSE TRY_CAST(regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 6) AS BIGINT) END AS response_size,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 7) AS referrer,
  regexp_extract(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"', 8) AS user_agent
FROM t WHERE regexp_matches(line, '^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
