-- Documents after exact line deduplication: a repeated line stays in the smallest doc_id only.
WITH lines AS (
    SELECT doc_id, u.i, string_split(coalesce(text, ''), chr(10))[u.i] AS line
    FROM documents, unnest(range(1, len(string_split(coalesce(text, ''), chr(10))) + 1)) AS u(i)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
    FROM lines
), shared AS (
    SELECT k, min(doc_id) AS holder FROM keyed WHERE length(k) >= 10
    GROUP BY k HAVING count(DISTINCT doc_id) > 1
), marked AS (
    SELECT keyed.*, holder IS NOT NULL AND holder <> doc_id AS gone
    FROM keyed LEFT JOIN shared USING (k)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
