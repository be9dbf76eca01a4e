-- Accuracy, precision, recall and F1 of each binary model.
WITH cc AS (
  SELECT run_id, model,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) AS n
  FROM model_scores WHERE model LIKE '%\_binary' ESCAPE '\' GROUP BY run_id, model
), bm AS (
  SELECT run_id, model, tp, tn, fp, fn, n,
    CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r
  FROM cc
)
SELECT run_id, model, accuracy, p AS precision, r AS recall,
  CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1
FROM bm
