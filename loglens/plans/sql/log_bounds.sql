-- Row count, size range and latest time.
SELECT count(*) AS rows, min(size) AS min_size, max(size) AS max_size, max(time) AS latest_time
FROM labelled_requests
