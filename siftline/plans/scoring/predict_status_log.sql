WITH
-- include: list_items
SELECT 'read' AS stage, '0' AS ok, list_key, count(*) AS n_events, NULL::BIGINT AS rows_reported
FROM items
WHERE reason = 'bad_json'
GROUP BY list_key
UNION ALL
SELECT 'predict', '1', 'spam:predictions', 1, count(*) FILTER (reason IS NULL)
FROM items
HAVING count(*) FILTER (reason IS DISTINCT FROM 'bad_json') > 0
UNION ALL
SELECT 'predict', '0', NULL, 1, NULL
FROM items
HAVING count(*) FILTER (reason IS DISTINCT FROM 'bad_json') = 0
