WITH
-- include: csv_records,
flushes AS (SELECT list_key, max(upload_id) AS last_flush_id FROM csv_uploads WHERE flush_first GROUP BY list_key),
kept AS (
    SELECT list_key, count(*) AS n_kept, min(pos) AS first_kept, max(pos) AS last_kept
    FROM list_entries ANTI JOIN flushes USING (list_key)
    GROUP BY list_key
),
appended AS (
    SELECT list_key, count(*) AS n_appended
    FROM records LEFT JOIN flushes USING (list_key)
    WHERE ok AND reason IS NULL AND upload_id >= coalesce(last_flush_id, upload_id)
    GROUP BY list_key
)
SELECT list_key,
    coalesce(n_kept, 0) + coalesce(n_appended, 0) AS n_items,
    coalesce(first_kept, 0) AS first_pos,
    coalesce(last_kept, -1) + coalesce(n_appended, 0) AS last_pos
FROM kept FULL JOIN appended USING (list_key)
