WITH
-- include: list_items
SELECT list_key, id, max(pos) AS pos, arg_max(text, pos) AS text, arg_max(label, pos) AS label,
    count(*) AS n_versions, count(DISTINCT label) > 1 AS relabeled
FROM items
WHERE reason IS NULL AND label IS NOT NULL
GROUP BY list_key, id
