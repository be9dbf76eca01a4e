-- Categories a fitted seven-class model cannot name.
WITH m AS (SELECT DISTINCT run_id, model FROM model_classes WHERE model LIKE '%\_multiclass' ESCAPE '\'),
c AS (SELECT DISTINCT category FROM labelled_requests WHERE category IS NOT NULL)
SELECT m.run_id, m.model, c.category
FROM m, c
WHERE NOT EXISTS (SELECT 1 FROM model_classes k
                  WHERE k.run_id = m.run_id AND k.model = m.model AND k.class_name = c.category)
