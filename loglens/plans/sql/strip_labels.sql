-- The labelled log without its label columns.
SELECT ip, time, method, path, status, size, referrer, user_agent FROM labelled_requests
