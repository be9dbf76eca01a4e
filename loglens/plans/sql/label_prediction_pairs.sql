-- True and predicted class of every score as integers.
SELECT score_id, run_id, model, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction
FROM model_scores
