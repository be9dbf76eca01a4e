-- Exact ROC area of each binary model (ties count one half).
WITH sc AS (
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
)
SELECT run_id, model, positives, negatives, auc FROM auc
