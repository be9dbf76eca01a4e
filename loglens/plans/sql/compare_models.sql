-- Headline metrics of every model side by side.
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
), sc AS (
  SELECT run_id, model, probability[2] AS score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE model LIKE '%\_binary' ESCAPE '\' GROUP BY run_id, model, probability[2]
), st AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM sc
), auc AS (
  SELECT run_id, model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM st GROUP BY run_id, model
), pr AS (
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
SELECT bm.run_id, bm.model, 'binary' AS task, bm.n AS rows, bm.accuracy, bm.p AS precision, bm.r AS recall,
  CASE WHEN bm.p + bm.r = 0 THEN 0.0 ELSE 2 * bm.p * bm.r / (bm.p + bm.r) END AS f1, auc.auc
FROM bm LEFT JOIN auc ON auc.run_id = bm.run_id AND auc.model = bm.model
UNION ALL
SELECT run_id, model, 'multiclass', rows, accuracy, weighted_precision, weighted_recall, weighted_f1, CAST(NULL AS DOUBLE)
FROM mm
