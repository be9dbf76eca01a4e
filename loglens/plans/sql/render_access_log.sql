-- Labelled requests rendered as combined-format lines at offset +0000.
SELECT ip || ' - - [' || strftime(timezone('UTC', time), '%d/%b/%Y:%H:%M:%S') || ' +0000] "' ||
    method || ' ' || path || ' HTTP/1.1" ' || CAST(status AS VARCHAR) || ' ' ||
    coalesce(CAST(size AS VARCHAR), '-') || ' "' || referrer || '" "' || user_agent || '"' AS line
FROM labelled_requests
