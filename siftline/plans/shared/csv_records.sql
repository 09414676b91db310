-- From csv_uploads to files(..., open_quote, header) and records(..., record_no, fields, id, text, label).
cells AS (
    SELECT upload_id, unnest(found) AS cell, generate_subscripts(found, 1) AS cell_no
    FROM (
        SELECT upload_id,
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '(?:"[^"]*"|[^",\n])*[,\n]')
                AS found
        FROM csv_uploads
    )
),
bare_cells AS (
    SELECT upload_id, cell_no, regexp_replace(cell, '(,|\r?\n)$', '') AS bare,
        count(*) FILTER (ends_with(cell, chr(10)))
            OVER (PARTITION BY upload_id ORDER BY cell_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM cells
),
lines AS MATERIALIZED (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS record_no,
        list(if(starts_with(bare, '"'), replace(bare[2:-2], '""', '"'), bare) ORDER BY cell_no) AS fields
    FROM bare_cells
    GROUP BY upload_id, line_no
    HAVING count(*) > 1 OR max(bare) <> ''
),
files AS (
    SELECT u.* EXCLUDE (content), coalesce(fields, []) AS header,
        (length(content) - length(replace(content, '"', ''))) % 2 = 1 AS open_quote,
        array_to_string(
            list_filter(if(has_label, ['id', 'label', 'text'], ['id', 'text']), lambda c: NOT list_contains(header, c)),
            ','
        ) AS lacking,
        NOT open_quote AND coalesce(lacking, '') = '' AS ok
    FROM csv_uploads u LEFT JOIN lines ON lines.upload_id = u.upload_id AND record_no = 0
),
records AS (
    SELECT files.*, record_no, fields,
        nullif(fields[list_position(header, 'id')], '') AS id,
        nullif(fields[list_position(header, 'text')], '') AS text,
        TRY_CAST(trunc(TRY_CAST(
            regexp_extract(fields[list_position(header, 'label')], '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE
        )) AS INT) AS label,
        CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN id IS NULL THEN 'empty_id'
            WHEN text IS NULL THEN 'empty_text'
            WHEN has_label AND label IS NULL THEN 'bad_label' END AS reason
    FROM files JOIN lines USING (upload_id)
    WHERE record_no > 0 AND NOT open_quote
)
