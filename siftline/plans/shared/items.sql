-- From payloads(payload, ...) to items(..., id, text, label, has_label, reason).
parsed AS (
    SELECT *,
        CASE WHEN json_valid(payload)
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN payload::JSON END AS document
    FROM payloads
),
members AS (
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS contents
    FROM parsed
),
picked AS (
    SELECT * EXCLUDE (names, contents),
        contents[list_position(names, 'id')] AS raw_id,
        contents[list_position(names, 'text')] AS raw_text,
        contents[list_position(names, 'label')] AS raw_label,
        list_contains(names, 'label') AS has_label
    FROM members
),
items AS MATERIALIZED (
    SELECT * EXCLUDE (document, raw_id, raw_text, raw_label),
        CASE WHEN json_type(raw_id) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN raw_id ->> '$' END AS id,
        CASE WHEN json_type(raw_text) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN raw_text ->> '$' END AS text,
        CASE WHEN json_type(raw_label) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (raw_label ->> '$') IN ('0', '1')
            THEN CASE trunc(TRY_CAST(raw_label ->> '$' AS DOUBLE)) WHEN 0 THEN 0 WHEN 1 THEN 1 END END AS label,
        CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN id IS NULL THEN 'bad_id'
            WHEN text IS NULL THEN 'bad_text' END AS reason
    FROM picked
)
