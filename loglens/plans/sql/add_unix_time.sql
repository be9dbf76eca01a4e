-- The labelled log with whole epoch seconds.
SELECT *, CAST(floor(epoch(time)) AS BIGINT) AS unix_time FROM labelled_requests
