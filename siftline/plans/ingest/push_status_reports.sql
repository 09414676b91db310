WITH
-- include: csv_records,
counts AS (
    SELECT upload_id, count(*) - count(reason) AS pushed, count(reason) AS skipped FROM records WHERE ok GROUP BY 1
)
SELECT upload_id, list_key, ok,
    CASE WHEN open_quote THEN 'open_quote' WHEN NOT ok THEN 'missing_columns' END AS problem,
    if(problem = 'missing_columns', lacking, NULL) AS missing,
    coalesce(pushed, 0) AS rows_pushed, coalesce(skipped, 0) AS rows_skipped
FROM files LEFT JOIN counts USING (upload_id)
