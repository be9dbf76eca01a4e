-- Rows a binary model flagged.
SELECT score_id, run_id, model, time, label, probability[2] AS score
FROM model_scores WHERE model LIKE '%\_binary' ESCAPE '\' AND prediction = 1.0
