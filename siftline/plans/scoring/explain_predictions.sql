WITH
-- include: list_items,
texts AS (
    SELECT list_key, pos, text, true AS collapse, 'models/spam_clf' AS model_dir FROM items WHERE reason IS NULL
),
-- include: scores,
shares AS (SELECT doc, token, count(*) * weight AS contribution FROM terms WHERE weight > 0 GROUP BY doc, token, weight)
SELECT list_key, pos, row_number() OVER (PARTITION BY doc ORDER BY contribution DESC, token)::INT AS place,
    token, contribution
FROM shares JOIN scores USING (doc)
WHERE z > 0
QUALIFY place <= 3
