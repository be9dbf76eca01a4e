-- The first five rows in a fixed total order.
SELECT CAST(row_number() OVER (ORDER BY time, ip, method, path, status, size NULLS FIRST, referrer,
         user_agent, anomalous, category) AS INTEGER) AS position, *
FROM (SELECT * FROM labelled_requests
      ORDER BY time, ip, method, path, status, size NULLS FIRST, referrer, user_agent, anomalous, category
      LIMIT 5)
