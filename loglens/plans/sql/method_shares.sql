-- Each method's row count and share.
SELECT method, count(*) AS rows, count(*) / (SELECT count(*) FROM labelled_requests) AS share
FROM labelled_requests GROUP BY method
