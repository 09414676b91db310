WITH
-- include: list_items
SELECT list_key,
    count(pos) AS n_items,
    count(pos) FILTER (reason IS DISTINCT FROM 'bad_json') AS n_decoded,
    count(pos) FILTER (reason IS NULL) AS n_valid,
    count(label) FILTER (reason IS NULL) AS n_labeled,
    n_labeled >= 10 AS can_train,
    n_decoded >= 1 AS can_predict
FROM (SELECT list_key FROM list_entries UNION SELECT list_key FROM csv_uploads) LEFT JOIN items USING (list_key)
GROUP BY list_key
