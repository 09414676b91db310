WITH
-- include: csv_records,
lists AS (
    SELECT list_key, count(*) AS n_uploads, count(*) FILTER (NOT ok) AS n_refused,
        max(upload_id) FILTER (flush_first) AS last_flush_id
    FROM files GROUP BY 1
),
loaded AS (SELECT list_key, upload_id FROM records WHERE ok AND reason IS NULL)
SELECT list_key, n_uploads, n_refused, last_flush_id,
    count(upload_id) FILTER (last_flush_id IS NULL OR upload_id >= last_flush_id) AS n_items
FROM lists LEFT JOIN loaded USING (list_key)
GROUP BY ALL
