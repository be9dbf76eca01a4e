-- Log lines trimmed of surrounding spaces, tabs, CR and LF.
SELECT line_id, source, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS line
FROM log_lines
