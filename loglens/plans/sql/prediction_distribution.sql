-- Rows per model and predicted class name.
WITH cls AS (SELECT DISTINCT run_id, model, class_index, class_name FROM model_classes)
SELECT s.run_id, s.model, p.class_name AS class, count(*) AS rows
FROM model_scores s
LEFT JOIN cls p ON p.run_id = s.run_id AND p.model = s.model AND CAST(p.class_index AS DOUBLE) = s.prediction
GROUP BY s.run_id, s.model, p.class_name
