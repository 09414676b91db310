WITH
-- include: csv_records
SELECT upload_id, record_no, if(list_contains(header, 'id'), id, upload_id || '-' || record_no) AS id, text, label
FROM records
WHERE len(fields) = len(header) AND text IS NOT NULL AND (label IN (0, 1) OR NOT list_contains(header, 'label'))
