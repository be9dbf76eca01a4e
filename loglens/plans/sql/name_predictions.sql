-- Class names of the true and predicted class of every score.
WITH cls AS (SELECT DISTINCT run_id, model, class_index, class_name FROM model_classes)
SELECT s.score_id, s.run_id, s.model, t.class_name AS true_class, p.class_name AS predicted_class
FROM model_scores s
LEFT JOIN cls t ON t.run_id = s.run_id AND t.model = s.model AND CAST(t.class_index AS DOUBLE) = s.label
LEFT JOIN cls p ON p.run_id = s.run_id AND p.model = s.model AND CAST(p.class_index AS DOUBLE) = s.prediction
