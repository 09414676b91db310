WITH
-- include: csv_records
SELECT upload_id, record_no, reason, len(fields)::INT AS n_fields FROM records WHERE ok AND reason IS NOT NULL
