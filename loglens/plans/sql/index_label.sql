-- Class index of each label value for both targets.
SELECT 'anomalous' AS target, CAST(anomalous AS VARCHAR) AS class_name, count(*) AS rows,
  CAST(anomalous AS DOUBLE) AS label
FROM labelled_requests GROUP BY anomalous
UNION ALL
SELECT 'category', category, rows, CAST(row_number() OVER (ORDER BY rows DESC, category) - 1 AS DOUBLE)
FROM (SELECT category, count(*) AS rows FROM labelled_requests GROUP BY category)
