-- The dashboard table of detected anomalies.
WITH cls AS (SELECT DISTINCT run_id, model, class_index, class_name FROM model_classes)
SELECT s.score_id, s.run_id, s.model, s.time, c.class_name AS type
FROM model_scores s JOIN cls c
  ON c.run_id = s.run_id AND c.model = s.model AND CAST(c.class_index AS DOUBLE) = s.prediction
WHERE s.model LIKE '%\_multiclass' ESCAPE '\' AND c.class_name <> 'not anomalous'
