-- Labelled requests rendered at offset +0330, one line per row.
SELECT ip || ' - - [' || strftime(timezone('UTC', time) + INTERVAL 210 MINUTE, '%d/%b/%Y:%H:%M:%S') || ' +0330] "' ||
    method || ' ' || path || ' HTTP/1.1" ' || CAST(status AS VARCHAR) || ' ' ||
    coalesce(CAST(size AS VARCHAR), '-') || ' "' || referrer || '" "' || user_agent || '"' AS line
FROM labelled_requests
