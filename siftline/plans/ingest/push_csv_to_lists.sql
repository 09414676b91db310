WITH
-- include: csv_records,
flushes AS (SELECT list_key, max(upload_id) AS flush_id FROM csv_uploads WHERE flush_first GROUP BY 1),
tails AS (SELECT list_key, max(pos) AS tail FROM list_entries ANTI JOIN flushes USING (list_key) GROUP BY 1)
SELECT list_key,
    coalesce(tail, -1) + row_number() OVER (PARTITION BY list_key ORDER BY upload_id, record_no) AS pos,
    upload_id, id, text, if(has_label, label, NULL) AS label
FROM records LEFT JOIN flushes USING (list_key) LEFT JOIN tails USING (list_key)
WHERE ok AND reason IS NULL AND (flush_id IS NULL OR upload_id >= flush_id)
