-- Accuracy and support-weighted metrics of each seven-class model.
WITH pr AS (
  SELECT run_id, model, label, prediction, count(*) AS n FROM model_scores WHERE model LIKE '%\_multiclass' ESCAPE '\'
  GROUP BY run_id, model, label, prediction
), ts AS (
  SELECT run_id, model, label, sum(n) AS labelled, sum(n) FILTER (WHERE label = prediction) AS correct
  FROM pr GROUP BY run_id, model, label
), ps AS (
  SELECT run_id, model, prediction AS label, sum(n) AS predicted FROM pr GROUP BY run_id, model, prediction
), pc AS (
  SELECT ts.run_id, ts.model, ts.labelled, coalesce(ts.correct, 0) AS correct,
    CASE WHEN coalesce(ps.predicted, 0) = 0 THEN 0.0 ELSE coalesce(ts.correct, 0) / ps.predicted END AS p,
    coalesce(ts.correct, 0) / ts.labelled AS r
  FROM ts LEFT JOIN ps ON ps.run_id = ts.run_id AND ps.model = ts.model AND ps.label = ts.label
), mm AS (
  SELECT run_id, model, CAST(sum(labelled) AS BIGINT) AS rows,
    sum(correct) / sum(labelled) AS accuracy,
    sum(labelled * p) / sum(labelled) AS weighted_precision,
    sum(labelled * r) / sum(labelled) AS weighted_recall,
    sum(labelled * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END) / sum(labelled) AS weighted_f1
  FROM pc GROUP BY run_id, model
)
SELECT run_id, model, rows, accuracy, weighted_precision, weighted_recall, weighted_f1 FROM mm
